"""Build the campaign dimension and the four fact tables. Each job fully overwrites its table."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.plans._inputs import snapshot_sources
from funnelmart.sources.raw import BUDGETS, CONVERSIONS, SPEND_REPORTS
from funnelmart.sources.warehouse import Warehouse
from funnelmart.upkeep.marts import (
    BudgetSnapshot,
    CampaignsMart,
    CohortsMart,
    MixMart,
    PacingMart,
    PerformanceMart,
)


def dim_campaigns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the campaign dimension, with one row per campaign."""
    [reports] = snapshot_sources(spark, input_dir, SPEND_REPORTS)
    return CampaignsMart(Warehouse(spark, output_dir), config, reports).rebuild()


def marketing_performance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write funnel counts, revenue, CAC and return on spend for each spend report."""
    sources = snapshot_sources(spark, input_dir, SPEND_REPORTS, CONVERSIONS)
    return PerformanceMart(Warehouse(spark, output_dir), config, *sources).rebuild()


def budget_pacing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write daily month-to-date spend against a linear budget target, with a pacing alert."""
    [reports] = snapshot_sources(spark, input_dir, SPEND_REPORTS)
    budgets = BudgetSnapshot(BUDGETS.read(spark, input_dir))
    return PacingMart(Warehouse(spark, output_dir), config, reports, budgets).rebuild()


def cohort_ltv_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the campaign dimension, then retention and lifetime value by cohort and cohort age."""
    warehouse = Warehouse(spark, output_dir)
    reports, conversions = snapshot_sources(
        spark, input_dir, SPEND_REPORTS, CONVERSIONS
    )
    campaigns = CampaignsMart(warehouse, config, reports).rebuild()
    return CohortsMart(warehouse, config, conversions, campaigns).rebuild()


def mmm_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the performance fact, then its daily channel totals with adstock."""
    warehouse = Warehouse(spark, output_dir)
    marketing_performance(spark, input_dir, warehouse.root, config)
    return MixMart(warehouse, config).rebuild()
