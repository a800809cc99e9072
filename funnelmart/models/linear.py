"""Linear and logistic models, fitted with MLlib and stored as a table of weights.

The table can be written, overwritten and queried like any other. Scoring is a plain column expression.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from funnelmart.functions.columns import sum_columns
from funnelmart.session import create_small_df

INTERCEPT = "intercept"
_TERMS_SCHEMA = "term string, weight double, training_mean double, training_rows bigint"

# Floating-point sums vary slightly between runs. Rounding keeps probabilities reproducible.
_LOGISTIC_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """Linear model with weights on the original feature scale. Nulls are imputed with training means."""

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float | None]
    training_rows: int

    def score(self) -> Column:
        """Return the prediction of a least-squares model, or the log-odds of a logistic model."""
        terms = (
            weight * coalesce(feature, lit(self.means[feature]))
            for feature, weight in self.weights.items()
            if weight
        )
        return sum_columns([lit(self.intercept), *terms])

    def probability(self) -> Column:
        """Return the predicted probability of a logistic model."""
        return 1 / (1 + exp(-self.score()))

    def effect(self, feature: str) -> Column:
        """Return the feature's contribution to the score, relative to its training mean."""
        return zeroifnull(self.weights[feature] * (col(feature) - self.means[feature]))

    def to_terms(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per feature and one for the intercept."""
        terms = {**self.weights, INTERCEPT: self.intercept}
        rows = [
            (term, terms[term], self.means.get(term), self.training_rows)
            for term in terms
        ]
        return create_small_df(spark, rows, _TERMS_SCHEMA)

    @classmethod
    def from_terms(cls, terms: DataFrame) -> "LinearModel":
        """Load a model from the output of ``to_terms``."""
        rows = {row.term: row for row in terms.collect()}
        intercept = rows.pop(INTERCEPT)
        return cls(
            intercept.weight,
            {term: row.weight for term, row in rows.items()},
            {term: row.training_mean for term, row in rows.items()},
            intercept.training_rows,
        )


@dataclass(frozen=True)
class _Profile:
    """Summary statistics of the training data, computed in a single pass."""

    rows: int
    label_mean: float | None
    label_varies: bool
    means: Mapping[str, float | None]
    varying: Sequence[str]

    @classmethod
    def of(cls, train_df: DataFrame, features: Sequence[str], label: str) -> "_Profile":
        columns = [label, *features]
        row_count, means, has_variance = train_df.agg(
            count("*"),
            array(*map(avg, columns)),
            array(*(F.min(column) < F.max(column) for column in columns)),
        ).first()
        varying = [
            feature for feature, varies in zip(features, has_variance[1:]) if varies
        ]
        return cls(
            row_count,
            means[0],
            bool(has_variance[0]),
            dict(zip(features, means[1:])),
            varying,
        )

    @property
    def has_signal(self) -> bool:
        return self.label_varies and bool(self.varying)

    def centred_vectors(self, train_df: DataFrame, label: Column) -> DataFrame:
        """Assemble mean-centred MLlib vectors, excluding constant features to avoid a singular fit."""
        centred = {
            name: zeroifnull(col(name) - self.means[name]) for name in self.varying
        }
        assembler = VectorAssembler(inputCols=list(centred), outputCol="features")
        return assembler.transform(train_df.withColumns({**centred, "label": label}))

    def model(self, score_at_mean: float, coefficients: Sequence[float]) -> LinearModel:
        """Build a model that scores ``score_at_mean`` when every feature is at its mean."""
        fitted_weights = dict(zip(self.varying, map(float, coefficients)))
        intercept = score_at_mean - sum(
            weight * self.means[name] for name, weight in fitted_weights.items()
        )
        weights = {feature: fitted_weights.get(feature, 0.0) for feature in self.means}
        return LinearModel(intercept, weights, self.means, self.rows)


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept. Constant and all-null features get weight 0.

    ``train_df`` is scanned several times, so it should be stored or materialized.
    """
    profile = _Profile.of(train_df, features, label)
    if not profile.rows:
        raise ValueError(f"Cannot fit a model of {label}: there are no training rows")
    if not profile.has_signal:
        return profile.model(profile.label_mean, [])
    # tol and maxIter only apply when collinear features make MLlib fall back to an iterative solver.
    regression = LinearRegression(solver="normal", regParam=0.0, tol=0.0, maxIter=1_000)
    fitted = regression.fit(
        profile.centred_vectors(train_df, col(label) - profile.label_mean)
    )
    return profile.model(profile.label_mean, fitted.coefficients)


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    prior_strength: float = 4.0,
) -> LinearModel:
    """Fit an L2-regularized logistic regression on a boolean label.

    Regularization weakens as the row count grows. If the label or all features are constant, the
    model predicts the Laplace-smoothed positive rate. ``train_df`` should be stored or materialized.
    """
    train_df = train_df.withColumn(label, col(label).cast("double"))
    profile = _Profile.of(train_df, features, label)
    if profile.has_signal:
        regression = LogisticRegression(
            family="binomial", regParam=prior_strength / profile.rows
        )
        fitted = regression.fit(profile.centred_vectors(train_df, col(label)))
        model = profile.model(fitted.intercept, fitted.coefficients)
    else:
        positives = (profile.label_mean or 0.0) * profile.rows
        model = profile.model(
            math.log((positives + 1) / (profile.rows - positives + 1)), []
        )
    return LinearModel(
        round(model.intercept, _LOGISTIC_DECIMAL_PLACES),
        {
            name: round(weight, _LOGISTIC_DECIMAL_PLACES)
            for name, weight in model.weights.items()
        },
        {
            name: round(mean or 0.0, _LOGISTIC_DECIMAL_PLACES)
            for name, mean in model.means.items()
        },
        model.training_rows,
    )


def evaluate_model(model: LinearModel, df: DataFrame, label: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared per split. ``df`` must have ``date`` and ``is_train`` columns."""
    error, row_count = col("error"), count("*")
    r2 = 1 - try_divide(avg(error * error), var_pop(label))
    return (
        df.withColumn("error", col(label) - model.score())
        .groupBy(when(col("is_train"), "train").otherwise("eval").alias("split"))
        .agg(
            row_count.alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            when(F.min(label) < F.max(label), r2).alias("r2"),
        )
    )


def global_explain(model: LinearModel, df: DataFrame) -> DataFrame:
    """Rank the features by their mean absolute effect on ``df``.

    For a linear model that effect is the feature's Shapley value (Lundberg and Lee, 2017).
    """
    feature_structs = (
        struct(
            lit(feature).alias("feature"),
            lit(weight).alias("weight"),
            avg(F.abs(model.effect(feature))).alias("attribution"),
        )
        for feature, weight in model.weights.items()
    )
    rank = row_number().over(Window.orderBy(desc("attribution"), "feature"))
    return (
        df.agg(array(*feature_structs).alias("features"))
        .select(inline("features"))
        .withColumn("rank", rank.cast("long"))
    )
