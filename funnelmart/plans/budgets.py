"""Jobs for budget planning, pacing and month-end close."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.operators import allocation, budgets, pacing
from funnelmart.sources.raw import BUDGETS, CONVERSIONS, MILESTONES, SPEND_REPORTS


def budget_month_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand the budget plan to a dense campaign-month grid, with quarter-to-date totals."""
    return budgets.budget_month_grid(BUDGETS.read(spark, input_dir))


def budget_month_close(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare spend with budget per campaign and month, projecting the open month."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    return budgets.budget_month_close(reports, BUDGETS.read(spark, input_dir))


def pacing_alert_episodes(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find each campaign's off-pace periods, with their duration and deviation from target."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    return pacing.find_alert_episodes(reports, BUDGETS.read(spark, input_dir), config)


def pacing_weekday_weighted(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute pacing against a target weighted by each channel's historical day-of-week spend."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    return pacing.compute_weekday_weighted_pacing(
        reports, BUDGETS.read(spark, input_dir), config
    )


def event_milestone_pacing(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute pacing of event campaigns against their planned milestone payments."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    return pacing.compute_milestone_pacing(
        MILESTONES.read(spark, input_dir), reports, config
    )


def budget_allocation(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reallocate the current total spend across campaigns to maximize expected return."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    conversions = CONVERSIONS.read(spark, input_dir)
    return allocation.allocate_budget(
        allocation.compute_campaign_returns(reports, conversions, config)
    )
