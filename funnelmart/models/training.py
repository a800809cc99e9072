"""Build training sets and fit the revenue and customer acquisition cost (CAC) models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    try_divide,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null
from funnelmart.functions.dates import calendar_day_window, calendar_features
from funnelmart.functions.metrics import sales_cycle_days
from funnelmart.functions.money import as_fraction, pence, pence_to_pounds
from funnelmart.models.linear import LinearModel, fit_least_squares
from funnelmart.operators.joins import lookup_join
from funnelmart.operators.performance import CAMPAIGN_DAY_KEY
from funnelmart.session import materialize

REVENUE_LABEL = "total_revenue"
CAC_LABEL = "cac"
CRM_FEATURES = ("avg_deal_size", "avg_icp_score", "avg_cycle_days")


def sequential_split(
    daily_df: DataFrame,
    eval_fraction: float,
    row_count: Column | int = 1,
    series: Sequence[str] = (),
) -> DataFrame:
    """Add a chronological ``is_train`` flag to a table with one row per ``series`` and date.

    Each row is weighted by ``row_count``. The earliest dates go to the training set, up to the
    training fraction. A date is never split, so the evaluation period cannot leak into training.
    """
    train_fraction = 1 - as_fraction(eval_fraction)
    date_window = Window.partitionBy(*series).orderBy("date")
    running_rows = F.sum(lit(row_count)).over(date_window)
    total_rows = F.sum(lit(row_count)).over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return daily_df.withColumn(
        "is_train",
        running_rows * train_fraction.denominator
        <= total_rows * train_fraction.numerator,
    )


def revenue_training_set(
    mix: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the revenue model's features and label from mix rows with non-null date and revenue."""
    daily_df = mix.filter(all_not_null("date", REVENUE_LABEL)).withColumns(
        calendar_features("date")
    )
    return sequential_split(
        daily_df.select("date", *config.revenue_features, REVENUE_LABEL),
        config.eval_fraction,
    )


def build_cac_labels(
    performance: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return CAC for paid campaign-days with a date and a win, excluding outliers that skew the fit."""
    is_eligible = col("is_paid_channel") & (col(CAC_LABEL) < config.cac_outlier_limit)
    return performance.filter(is_eligible & isnotnull("date")).select(
        "date", "campaign_id", CAC_LABEL
    )


def cac_training_set(
    mix: DataFrame, performance: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join the output of ``build_cac_labels`` to the mix and calendar features by date."""
    labels = materialize(build_cac_labels(performance, config))
    daily_features = (
        sequential_split(
            labels.groupBy("date").count(), config.eval_fraction, col("count")
        )
        .join(mix, "date")
        .withColumns(calendar_features("date"))
    )
    # Safe to broadcast: the features have only one row per date.
    return labels.join(broadcast(daily_features), "date").select(
        "date", "campaign_id", *config.cac_features, "split_date", CAC_LABEL, "is_train"
    )


def with_crm_features(campaign_days: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Add point-in-time averages of each campaign's deals, using only data from before each day.

    Deal size and ICP score are available from a deal's creation, and its sales cycle from its close.
    """
    created_df = opportunities.select(
        "campaign_id",
        col("created_date").alias("date"),
        pence("deal_size").alias("avg_deal_size"),
        col("icp_score").alias("avg_icp_score"),
    )
    closed_df = opportunities.select(
        "campaign_id",
        col("close_date").alias("date"),
        sales_cycle_days().alias("avg_cycle_days"),
    )
    timeline = (
        campaign_days.select(*CAMPAIGN_DAY_KEY, lit(True).alias("is_wanted"))
        .unionByName(created_df, allowMissingColumns=True)
        .unionByName(closed_df, allowMissingColumns=True)
        .filter(all_not_null(*CAMPAIGN_DAY_KEY))
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(
            bool_or("is_wanted").alias("is_wanted"),
            *(F.sum(name).alias(f"sum_{name}") for name in CRM_FEATURES),
            *(count(name).alias(f"count_{name}") for name in CRM_FEATURES),
        )
    )
    prior_window = calendar_day_window("campaign_id").rangeBetween(
        Window.unboundedPreceding, -1
    )
    means = {
        name: try_divide(
            F.sum(f"sum_{name}").over(prior_window),
            F.sum(f"count_{name}").over(prior_window),
        )
        for name in CRM_FEATURES
    }
    features_df = (
        timeline.withColumns(means)
        .filter("is_wanted")
        .select(*CAMPAIGN_DAY_KEY, *CRM_FEATURES)
    )
    enriched_df = lookup_join(campaign_days, features_df, CAMPAIGN_DAY_KEY, "left")
    return enriched_df.withColumn("avg_deal_size", pence_to_pounds("avg_deal_size"))


def fit_revenue_model(
    training_set: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> LinearModel:
    """Fit the daily revenue model on the training split of ``revenue_training_set``."""
    return fit_least_squares(
        training_set.filter("is_train"), config.revenue_features, REVENUE_LABEL
    )


def fit_cac_model(
    training_set: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    extra_features: Sequence[str] = (),
) -> LinearModel:
    """Fit the acquisition-cost model on the training split of ``cac_training_set``."""
    features = [*config.cac_features, *extra_features]
    return fit_least_squares(training_set.filter("is_train"), features, CAC_LABEL)


@dataclass
class ModelInputs:
    """Input tables for the revenue and CAC models. Training sets are computed lazily and cached."""

    performance: DataFrame
    mix: DataFrame
    config: MarketingConfig = DEFAULT_CONFIG

    @cached_property
    def revenue_set(self) -> DataFrame:
        """The materialized ``revenue_training_set``."""
        return materialize(revenue_training_set(self.mix, self.config))

    @cached_property
    def cac_set(self) -> DataFrame:
        """The materialized ``cac_training_set``."""
        return materialize(cac_training_set(self.mix, self.performance, self.config))

    def fit_revenue_model(self) -> LinearModel:
        """Fit the revenue model."""
        return fit_revenue_model(self.revenue_set, self.config)

    def fit_cac_model(self) -> LinearModel:
        """Fit the acquisition-cost model."""
        return fit_cac_model(self.cac_set, self.config)
