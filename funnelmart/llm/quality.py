"""Document quality classifier trained with positive-unlabelled (PU) learning.

The corpus is modelled as a mixture of text like the trusted documents, with proportion ``prior``,
and other text. The prior is estimated over the whole corpus (Garg et al., "Mixture proportion
estimation and PU learning", 2021). The classifier then minimizes the non-negative PU risk of
Kiryo et al. ("Positive-unlabeled learning with non-negative risk estimator").
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, count_if, floor, lit, xxhash64

from funnelmart.llm.batches import Texts, map_texts, configure_python_workers
from funnelmart.llm.text_features import FEATURES, measure
from funnelmart.llm.training import Adam, sigmoid

# Maps the scores of positive and unlabelled rows to the loss gradients for their logits.
Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_INLIER_QUANTILES = (0.005, 0.995)
_MIN_SCALE = 0.01
# Ratio features are noisy for short texts; at this word count they get half weight.
_UNCERTAIN_WORDS = 10
_SCORE_BINS = 200
_STEPS, _RATE = 300, 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier that penalizes features outside their typical range in trusted text."""

    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def deviations(self, features: np.ndarray) -> np.ndarray:
        """Return the classifier inputs: each feature's deviation above and below its range."""
        n_words = np.expm1(features[:, -1:])
        confidence = np.ones(features.shape)
        confidence[:, :-1] = n_words / (n_words + _UNCERTAIN_WORDS)
        excess = [features - self.high, self.low - features]
        return np.hstack(
            [np.log1p(np.maximum(x, 0) * confidence / self.scale) for x in excess]
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is high quality. Texts without words score 0."""
        return sigmoid(self.deviations(features) @ self.weights + self.bias) * (
            features[:, -1] > 0
        )


def _naive_logistic_loss(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return logistic loss gradients with unlabelled rows as negatives. Biased, but ranks well."""
    return (positive - 1) / len(positive), unlabelled / len(unlabelled)


def non_negative_risk_gradients(
    prior: float, positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return logit gradients of prior * E_p[1 - s] + max(0, E_u[s] - prior * E_p[s]) for scores s.

    The second term estimates the loss on negatives. An estimate below zero indicates overfitting,
    in which case the step performs gradient ascent on that term alone.
    """
    grad_positive = prior * positive * (1 - positive) / len(positive)
    grad_unlabelled = unlabelled * (1 - unlabelled) / len(unlabelled)
    if unlabelled.mean() < prior * positive.mean():
        return grad_positive, -grad_unlabelled
    return -2 * grad_positive, grad_unlabelled


def _minimize_objective(
    model: QualityModel, samples: list[np.ndarray], objective: Objective, decay: float
) -> QualityModel:
    inputs = [model.deviations(sample) for sample in samples]
    params = {"weights": np.zeros(len(model.weights)), "bias": np.zeros(1)}
    optimizer = Adam(params)
    weights = params["weights"]
    bias = params["bias"]
    for step in range(_STEPS):
        grad_logits = objective(*(sigmoid(rows @ weights + bias) for rows in inputs))
        gradients = {
            "weights": sum(map(np.matmul, grad_logits, inputs)) + decay * weights,
            "bias": sum(map(np.sum, grad_logits)),
        }
        optimizer.step(gradients, _RATE * (1 - step / _STEPS))
        # Keep the weights non-positive, so deviating from trusted text never raises a score.
        np.minimum(weights, 0, out=weights)
    return replace(model, weights=weights, bias=bias.item())


def _estimate_prior(labelled_df: DataFrame, ranker: QualityModel) -> float:
    """Estimate the class prior as the ratio of the corpus and trusted fractions above a threshold.

    Nearly all top-scoring rows are positives, so this ratio approximates the prior. The score
    threshold is chosen to minimize the ratio's upper confidence bound.
    """
    score_bin = floor(col("quality") * _SCORE_BINS).alias("bin")
    bins = (
        score_quality(labelled_df, ranker)
        .groupBy(score_bin)
        .agg(count_if("trusted"), count("*"))
    )
    counts = np.cumsum(
        [row[1:] for row in sorted(bins.collect(), reverse=True)], axis=0
    )
    trusted_frac, corpus_frac = (counts[counts[:, 0] > 0] / counts[-1]).T
    best_idx = np.argmin(
        (corpus_frac + (0.5 / np.sqrt(counts[-1])).sum()) / trusted_frac
    )
    return float(min(corpus_frac[best_idx] / trusted_frac[best_idx], 1))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` array column holding the ``FEATURES`` of the full ``text``."""

    def compute_features(texts: Texts) -> pa.Array:
        rows = pa.FixedSizeListArray.from_arrays(measure(texts).ravel(), len(FEATURES))
        return rows.cast(pa.list_(pa.float32()))

    return docs.withColumn(
        "features", map_texts(docs.sparkSession, compute_features, "array<float>")
    )


def fit_quality_model(
    features_df: DataFrame, trusted: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Fit a model from ``extract_text_features`` output and the ``doc_id`` of trusted rows.

    ``features_df`` is scanned several times, so it should be materialized first. The whole corpus,
    including trusted rows, is the unlabelled set. The prior is estimated over all of it, while the
    weights are fitted on hash-based samples of at most ``sample_rows`` trusted and ``sample_rows``
    unlabelled rows. If there are no trusted rows, every text with words scores 0.5.
    """
    trusted_flags = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    labelled_df = features_df.select("doc_id", "features").join(
        trusted_flags, "doc_id", "left"
    )
    sampled_features = (
        df.orderBy(xxhash64("doc_id", "features"))
        .limit(sample_rows)
        .toArrow()["features"]
        for df in (
            labelled_df.filter("trusted"),
            features_df.select("doc_id", "features"),
        )
    )
    samples = [
        _to_feature_matrix(features.combine_chunks()) for features in sampled_features
    ]
    positives = samples[0] if len(samples[0]) else np.zeros((1, len(FEATURES)))
    low, high = np.quantile(positives, _INLIER_QUANTILES, axis=0)
    scale = positives.std(axis=0) + _MIN_SCALE
    model = QualityModel(
        low, high, scale, np.zeros(2 * len(FEATURES)), bias=0.0, prior=0.5
    )
    if not len(samples[0]):
        return model
    prior = _estimate_prior(
        labelled_df,
        _minimize_objective(model, samples, _naive_logistic_loss, decay=1e-3),
    )
    objective = partial(non_negative_risk_gradients, prior)
    return _minimize_objective(
        replace(model, prior=prior), samples, objective, decay=1e-4
    )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 based on ``features``. Null and wordless texts get 0."""
    configure_python_workers(features_df.sparkSession)

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.score(_to_feature_matrix(features)))

    return features_df.withColumn("quality", score("features"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``, without adding columns."""
    quality = map_texts(
        docs.sparkSession, lambda texts: pa.array(model.score(measure(texts))), "double"
    )
    return docs.filter(quality >= threshold)
