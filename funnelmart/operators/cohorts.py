"""Acquisition cohorts and their lifetime value (LTV).

Conversions are pre-aggregated to one row per user and month, so downstream row counts per user are
bounded by the number of months, even for user IDs with very many conversions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null
from funnelmart.functions.dates import cohort_age_month, month_start
from funnelmart.functions.labels import is_win, won_revenue
from funnelmart.functions.metrics import retention_rate
from funnelmart.functions.money import money_per_unit, money_sum
from funnelmart.operators.campaigns import attach_channel
from funnelmart.operators.groups import with_group_aggregates
from funnelmart.operators.skew import repartition_unless_skewed

COHORT_KEY = ["cohort_month", "campaign_id"]
MATRIX_KEY = ["acquisition_cohort_month", "acquisition_campaign_id", "cohort_age_month"]

# Sort order that determines a user's first conversion (ascending, nulls first).
_ACQUISITION_ORDER = ["conversion_date", "conversion_id", "campaign_id"]


def _first_conversion_aggregates() -> dict[str, Column]:
    """Return the per-user aggregate expressions required by ``_acquisition_columns``."""
    return {
        "acquisition_date": F.min("conversion_date"),
        "first_row": F.min(struct(*_ACQUISITION_ORDER, "conversion_type")),
    }


def _acquisition_columns() -> list[Column]:
    """Return the acquisition date, cohort month, campaign and conversion type columns."""
    return [
        col("acquisition_date"),
        month_start("acquisition_date").alias("acquisition_cohort_month"),
        col("first_row.campaign_id").alias("acquisition_campaign_id"),
        col("first_row.conversion_type").alias("acquisition_conversion_type"),
    ]


def compute_user_acquisition(
    conversions: DataFrame, /, **measures: Column
) -> DataFrame:
    """Return each user's acquisition attributes and any additional aggregate ``measures``.

    Campaign and conversion type always come from the same conversion. Supports streaming input.
    """
    aggregates = _first_conversion_aggregates() | measures
    return (
        conversions.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select("user_id", *_acquisition_columns(), *measures)
    )


def user_lifecycle(conversions: DataFrame) -> DataFrame:
    """Enrich conversions that have a user ID with acquisition attributes and cohort age."""
    user_conversions = conversions.filter(isnotnull("user_id"))
    return with_group_aggregates(
        user_conversions, ["user_id"], _first_conversion_aggregates()
    ).select(
        "conversion_id",
        "user_id",
        "conversion_date",
        "conversion_type",
        zeroifnull("revenue").alias("revenue"),
        *_acquisition_columns(),
        cohort_age_month("conversion_date", "acquisition_date").alias(
            "cohort_age_month"
        ),
    )


def compute_cohort_sizes(acquisitions: DataFrame) -> DataFrame:
    """Count users per acquisition month and campaign from ``compute_user_acquisition`` output."""
    return acquisitions.groupBy(
        "acquisition_cohort_month", "acquisition_campaign_id"
    ).agg(count("*").alias("total_cohort_users"))


def merge_user_months(activity: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``activity`` to one row per user, month and ``extra_keys``.

    ``activity`` must have the columns returned by ``aggregate_user_months``.
    """
    return activity.groupBy("user_id", *extra_keys, "month").agg(
        F.min("first_row").alias("first_row"),
        money_sum("revenue").alias("revenue"),
        money_sum("won_revenue").alias("won_revenue"),
        F.sum("wins").alias("wins"),
    )


def aggregate_user_months(
    conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the first conversion, revenue and wins for each user and month with a conversion."""
    activity = repartition_unless_skewed(
        conversions.filter(isnotnull("user_id")), ["user_id"]
    ).select(
        "user_id",
        month_start("conversion_date").alias("month"),
        struct(*_ACQUISITION_ORDER).alias("first_row"),
        "revenue",
        won_revenue(config).alias("won_revenue"),
        is_win(config).cast("int").alias("wins"),
    )
    return merge_user_months(activity)


def aggregate_cohort_cells(
    user_months: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute active users, wins and revenue per cohort and age from ``aggregate_user_months``.

    Cohorts and cells are computed separately for each combination of ``extra_keys`` values.
    """
    month = col("month")
    user_window = Window.partitionBy("user_id", *extra_keys)
    cohort_month = F.min(month).over(user_window)
    first_win_month = F.min(when(col("wins") > 0, month)).over(user_window)
    months_with_cohort = user_months.withColumns(
        {
            "cohort_month": cohort_month,
            "campaign_id": F.min("first_row").over(user_window)["campaign_id"],
            "age": cohort_age_month(month, cohort_month),
            "has_first_win": month == first_win_month,
        }
    )
    return months_with_cohort.groupBy(*extra_keys, *COHORT_KEY, "age").agg(
        count("*").alias("active_users"),
        money_sum("revenue").alias("revenue"),
        money_sum("won_revenue").alias("won_revenue"),
        F.sum("wins").alias("wins"),
        count_if("has_first_win").alias("new_customers"),
    )


def compute_cohort_activity(
    conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the cohort matrix cells directly from conversions."""
    return aggregate_cohort_cells(aggregate_user_months(conversions, config))


def attach_cohort_size(cells: DataFrame) -> DataFrame:
    """Add ``cohort_users``, which is null when the cohort month or campaign is null.

    Every user is active in their first month, so the cohort size is the active user count at age 0.
    """
    initial_users = when(
        all_not_null(*COHORT_KEY) & (col("age") == 0), col("active_users")
    )
    return cells.withColumn(
        "cohort_users", F.max(initial_users).over(Window.partitionBy(*COHORT_KEY))
    )


def with_lifetime_value(
    cells: DataFrame, campaigns: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Convert cohort cells to LTV matrix rows, appending ``passthrough_cols``.

    ``cells`` must contain every cell of each cohort it includes.
    """
    cumulative_window = Window.partitionBy(*COHORT_KEY).orderBy("age")
    cumulative_revenue = money_sum("revenue", over=cumulative_window)
    cumulative_won_revenue = money_sum("won_revenue", over=cumulative_window)
    return attach_cohort_size(attach_channel(cells, campaigns)).select(
        col("cohort_month").alias("acquisition_cohort_month"),
        col("campaign_id").alias("acquisition_campaign_id"),
        col("channel").alias("acquisition_channel"),
        col("age").alias("cohort_age_month"),
        col("cohort_users").alias("total_cohort_users"),
        col("active_users").alias("active_users_in_period"),
        retention_rate("active_users", "cohort_users").alias("retention_rate_pct"),
        col("revenue").alias("gross_period_revenue"),
        col("won_revenue").alias("period_closed_won_revenue"),
        col("wins").alias("period_closed_won_count"),
        cumulative_revenue.alias("cumulative_cohort_revenue"),
        money_per_unit(cumulative_revenue, "cohort_users").alias(
            "cumulative_per_user_ltv"
        ),
        money_per_unit(cumulative_won_revenue, "cohort_users").alias(
            "cumulative_closed_won_ltv_per_user"
        ),
        *passthrough_cols,
    )


def cohort_ltv_matrix(
    conversions: DataFrame,
    campaigns: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute retention and LTV per acquisition month, campaign and cohort age with activity."""
    return with_lifetime_value(compute_cohort_activity(conversions, config), campaigns)
