"""Jobs for campaign history, the campaign catalog and daily campaign totals."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.operators import campaigns
from funnelmart.sources.raw import (
    BUDGETS,
    CONVERSIONS,
    OPPORTUNITIES,
    SPEND_REPORTS,
    TOUCHPOINTS,
)
from funnelmart.sources.warehouse import Warehouse

HISTORY_TABLE = "dim_campaign_history"


def campaign_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write campaign label history (SCD Type 2), and credit conversions to their as-of version."""
    reports = SPEND_REPORTS.with_load_time.read(spark, input_dir)
    conversions = CONVERSIONS.read(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    versions = warehouse.replace(
        HISTORY_TABLE, campaigns.build_campaign_versions(reports)
    )
    return campaigns.attach_version_conversions(versions, conversions, config)


def campaign_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the campaigns referenced by any source, to find those missing from the dimension."""
    sources = [
        ("report_rows", SPEND_REPORTS, "date"),
        ("conversion_rows", CONVERSIONS, "conversion_date"),
        ("budget_rows", BUDGETS, "budget_month"),
        ("touchpoint_rows", TOUCHPOINTS, "touched_at"),
        ("opportunity_rows", OPPORTUNITIES, "created_date"),
    ]
    return campaigns.campaign_catalog(
        [
            (count_column, table.read(spark, input_dir), date_column)
            for count_column, table, date_column in sources
        ]
    )


def campaign_day_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each campaign's daily totals, filling in missing dates."""
    return campaigns.campaign_day_grid(SPEND_REPORTS.read(spark, input_dir))
