"""Dashboard views of campaign performance and audiences."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.operators import audiences, reporting
from funnelmart.plans._inputs import read_campaigns, read_performance, read_win_metrics
from funnelmart.sources.raw import CONVERSIONS, SPEND_REPORTS, TOUCHPOINTS
from funnelmart.sources.warehouse import Warehouse

EXPORT_TABLE = "performance_report"


def performance_report_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the performance report, sorted by descending date across files in filename order."""
    report = reporting.with_report_position(read_performance(spark, input_dir, config))
    return Warehouse(spark, output_dir).replace(EXPORT_TABLE, report)


def channel_scorecard(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up totals and efficiency by month and channel, with subtotals and a grand total."""
    return reporting.channel_scorecard(read_performance(spark, input_dir, config))


def campaign_leaderboard(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the top ten paid campaigns by return on spend for each month and channel."""
    return reporting.campaign_leaderboard(read_win_metrics(spark, input_dir, config))


def trailing_campaign_efficiency(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute trailing 7-day and 28-day spend, CAC and return on spend per campaign-day."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    conversions = CONVERSIONS.read(spark, input_dir)
    return reporting.compute_trailing_efficiency(reports, conversions, config)


def click_dropoff_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect campaign-days with unusually high click-to-session drop-off."""
    return reporting.detect_click_dropoffs(SPEND_REPORTS.read(spark, input_dir))


def approx_cac_quantiles(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate daily CAC quantiles by channel and quarter."""
    return reporting.estimate_cac_quantiles(
        read_win_metrics(spark, input_dir, config), config
    )


def approx_channel_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct users reached by each channel, daily and over 28 days."""
    touchpoints = TOUCHPOINTS.read(spark, input_dir)
    return audiences.estimate_channel_reach(
        touchpoints, read_campaigns(spark, input_dir)
    )


def approx_channel_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of channels."""
    touchpoints = TOUCHPOINTS.read(spark, input_dir)
    return audiences.estimate_channel_overlap(
        touchpoints, read_campaigns(spark, input_dir)
    )
