"""Data quality checks on the raw tables, and source-to-mart reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.operators import quality, reconciliation
from funnelmart.sources.raw import BUDGETS, CONVERSIONS, CRM_EVENTS, SPEND_REPORTS


def source_schema_tests(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count null and duplicate keys, invalid values, orphans and inconsistent rows per source."""
    tables = (SPEND_REPORTS, CONVERSIONS, CRM_EVENTS, BUDGETS)
    return quality.check_sources(
        *(table.read(spark, input_dir) for table in tables), config
    )


def conversion_id_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ranges of missing conversion IDs."""
    return quality.find_id_gaps(CONVERSIONS.read(spark, input_dir), "conversion_id")


def revenue_reconciliation(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the monthly won revenue that the performance fact drops or double-counts."""
    conversions = CONVERSIONS.read(spark, input_dir)
    reports = SPEND_REPORTS.read(spark, input_dir)
    return reconciliation.reconcile_revenue(conversions, reports, config)


def spend_reconciliation(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile reported and analytical spend by month and channel, with gaps and late rows."""
    reports = SPEND_REPORTS.with_load_time.read(spark, input_dir)
    return reconciliation.reconcile_spend(reports, config)
