"""Staging views that cast raw columns from any stored type and fail on invalid values."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.operators import staging
from funnelmart.sources.raw import CONVERSIONS, CRM_EVENTS, SPEND_REPORTS


def stg_marketing_performance(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage spend reports with a date: cast types, zero-fill nulls and flag paid channels."""
    return staging.stage_spend_reports(SPEND_REPORTS.scan(spark, input_dir), config)


def stg_conversions(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage conversions with an ID and date: cast types and add a win flag and funnel stage."""
    return staging.stage_conversions(CONVERSIONS.scan(spark, input_dir), config)


def stg_crm_events(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage status changes with a user and date: cast types and add a paying flag and segment."""
    return staging.stage_crm_events(CRM_EVENTS.scan(spark, input_dir), config)
