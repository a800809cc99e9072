"""Drill-down jobs that expose the marts' intermediate tables for tracing a metric to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.operators import calendars, cohorts, mix, pacing, performance
from funnelmart.plans._inputs import read_win_metrics
from funnelmart.sources.raw import CONVERSIONS, SPEND_REPORTS


def date_spine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count spend reports for every date in the reporting period, including dates with none."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    daily_counts = reports.groupBy("date").agg(count("*").alias("report_rows"))
    min_date, max_date = (
        reports.agg(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        calendars.build_date_spine(spark, min_date, max_date)
        .join(daily_counts, "date", "left")
        .fillna(0)
    )


def daily_funnel(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate stage counts and won revenue per campaign-day, with or without a spend report."""
    return performance.aggregate_daily_funnel(
        CONVERSIONS.read(spark, input_dir), config
    )


def last_touch_attribution(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each spend report with its attributed conversions and revenue."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    return performance.attribute_last_touch(
        reports, daily_funnel(spark, input_dir, config)
    )


def month_to_date_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily and month-to-date spend per campaign and channel, before joining budgets."""
    return pacing.with_month_to_date_spend(
        pacing.aggregate_daily_spend(SPEND_REPORTS.read(spark, input_dir))
    )


def channel_pivot(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot daily spend and impressions by channel, with daily revenue, before applying adstock."""
    return mix.pivot_by_channel(read_win_metrics(spark, input_dir, config), config)


def user_acquisition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's acquisition date, campaign and funnel stage."""
    return cohorts.compute_user_acquisition(CONVERSIONS.read(spark, input_dir))


def cohort_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count acquired users per campaign and month."""
    return cohorts.compute_cohort_sizes(user_acquisition(spark, input_dir))


def cohort_activity(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate active users, revenue, wins and first-time customers by cohort and cohort age."""
    return cohorts.compute_cohort_activity(CONVERSIONS.read(spark, input_dir), config)
