"""Campaign dimensions: current lookup, SCD Type 2 history, catalog and dense daily grid."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null, total
from funnelmart.functions.labels import channel_spend_type
from funnelmart.functions.money import money_sum, pence, pence_to_pounds
from funnelmart.operators.calendars import fill_gaps, sum_by_period
from funnelmart.operators.groups import last_per_group
from funnelmart.operators.joins import lookup_join, materialize_for_size_estimate
from funnelmart.operators.performance import CAMPAIGN_DAY_KEY, aggregate_daily_funnel
from funnelmart.operators.skew import HotKeys, repartition_unless_skewed


def dim_campaigns(
    reports: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the campaign dimension with one row per campaign, so joins to it never fan out.

    Conflicting reports are resolved by taking the maximum of each attribute independently.
    """
    return reports.groupBy("campaign_id").agg(
        F.max("channel").alias("channel"),
        F.max("source_medium").alias("source_medium"),
        F.max(channel_spend_type(config)).alias("channel_spend_type"),
    )


def attach_channel(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``channel`` from the campaign dimension; null for a null or unknown campaign.

    ``df`` must be aggregated to a few rows per campaign. Otherwise use ``attach_channel_to_events``.
    """
    return df.join(campaigns.select("campaign_id", "channel"), "campaign_id", "left")


def attach_channel_to_events(
    events: DataFrame, campaigns: DataFrame, how: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``channel`` to event-level rows, which may be skewed by campaign.

    With ``how="inner"``, events whose campaign has no channel are dropped.
    """
    channel_lookup = campaigns.select("campaign_id", "channel").filter(
        isnotnull("channel")
    )
    return lookup_join(
        events,
        materialize_for_size_estimate(channel_lookup),
        ["campaign_id"],
        how,
        hot_keys,
    )


def build_campaign_versions(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 campaign dimension that tracks ``channel`` and ``source_medium``.

    Each day's attributes come from its latest report. ``valid_to`` is exclusive, and is null for
    the current version.
    """
    latest_daily_reports = last_per_group(
        repartition_unless_skewed(
            reports.filter(all_not_null(*CAMPAIGN_DAY_KEY)), ["campaign_id"]
        ),
        CAMPAIGN_DAY_KEY,
        ["loaded_at", "channel", "source_medium"],
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("date")
    attributes = struct("channel", "source_medium")
    valid_to = lead("date").over(campaign_window)
    return (
        latest_daily_reports.withColumn(
            "relabelled", ~attributes.eqNullSafe(lag(attributes).over(campaign_window))
        )
        .filter("relabelled")
        .select(
            "campaign_id",
            row_number().over(campaign_window).cast("long").alias("version"),
            "channel",
            "source_medium",
            col("date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def attach_version_conversions(
    versions: DataFrame,
    conversions: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add the conversions and won revenue within each campaign version's validity period."""
    daily_conversions = aggregate_daily_funnel(conversions, config).select(
        "campaign_id",
        col("conversion_date").alias("date"),
        col("total_conversions").alias("conversions"),
        pence("attributed_revenue").alias("closed_won_revenue"),
    )
    version_totals = sum_by_period(
        versions,
        daily_conversions.filter(all_not_null(*CAMPAIGN_DAY_KEY)),
        "campaign_id",
        "valid_from",
    )
    return version_totals.withColumn(
        "closed_won_revenue", pence_to_pounds("closed_won_revenue")
    )


def campaign_catalog(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """List all campaigns across the sources, with row counts and first and last seen dates.

    Each source is a tuple of (output count column, DataFrame, date column). The channel comes from
    the first source with a non-null channel for the campaign.
    """
    count_cols = [count_col for count_col, _, _ in sources]

    def summarize_source(count_col: str, df: DataFrame, date_col: str) -> DataFrame:
        event_date = col(date_col).cast("date")
        channel = (
            F.max("channel") if "channel" in df.columns else lit(None).cast("string")
        )
        return (
            df.filter(isnotnull("campaign_id"))
            .groupBy("campaign_id")
            .agg(
                count("*").alias(count_col),
                F.min(event_date).alias("first_seen"),
                F.max(event_date).alias("last_seen"),
                channel.alias("channel"),
                lit(count_cols.index(count_col)).alias("preference"),
            )
        )

    source_summaries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (summarize_source(*source) for source in sources),
    )
    return source_summaries.groupBy("campaign_id").agg(
        min_by("channel", when(isnotnull("channel"), col("preference"))).alias(
            "channel"
        ),
        *(total(count_col).alias(count_col) for count_col in count_cols),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def campaign_day_grid(reports: DataFrame) -> DataFrame:
    """Return one row per campaign and day of its flight, zero-filling days without a report."""
    daily_totals = (
        reports.filter(all_not_null(*CAMPAIGN_DAY_KEY))
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(
            count("*").alias("report_rows"),
            total("impressions").alias("impressions"),
            total("clicks").alias("clicks"),
            money_sum("spend").alias("spend"),
            total("sessions").alias("sessions"),
        )
    )
    launch_date = F.min("date").over(Window.partitionBy("campaign_id").orderBy("date"))
    daily_with_launch = daily_totals.withColumn("launch", launch_date)
    return fill_gaps(daily_with_launch, ["campaign_id", "launch"], "date").select(
        *CAMPAIGN_DAY_KEY,
        (datediff("date", "launch") + 1).cast("long").alias("flight_day"),
        "report_rows",
        (col("report_rows") == 0).alias("is_gap"),
        "impressions",
        "clicks",
        "spend",
        "sessions",
    )
