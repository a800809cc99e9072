"""Scheduled incremental refreshes of individual marts, each returning the mart with change flags.

A run applies every raw file the mart has not yet processed, regardless of its rows' load times.
If the mart does not exist, it is first built as of ``first_cutoff``.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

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
from funnelmart.upkeep.stored_table import StoredTable

INITIAL_LOAD_CUTOFF = dt.datetime(2025, 6, 1)


def _read_refreshed_mart(mart: StoredTable) -> DataFrame:
    mart.refresh()
    return mart.with_change_marks()


def performance_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    first_cutoff: dt.datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Apply new and late reports and conversions to the performance fact, flagging changes."""
    sources = snapshot_sources(spark, input_dir, SPEND_REPORTS, CONVERSIONS)
    mart = PerformanceMart(Warehouse(spark, output_dir), config, *sources)
    mart.as_of(first_cutoff).build_if_missing()
    return _read_refreshed_mart(mart)


def pacing_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    first_cutoff: dt.datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Apply new reports and budgets to the pacing fact, returning each row's previous alert."""
    [reports] = snapshot_sources(spark, input_dir, SPEND_REPORTS)
    budgets = BudgetSnapshot(BUDGETS.read(spark, input_dir))
    mart = PacingMart(Warehouse(spark, output_dir), config, reports, budgets)
    mart.as_of(first_cutoff).build_if_missing()
    return _read_refreshed_mart(mart).drop("previous_budget")


def budget_change_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    first_cutoff: dt.datetime = dt.datetime(2025, 4, 1),
) -> DataFrame:
    """Apply budget inserts, updates and deletes to the pacing fact, returning previous values.

    If the table is missing, first build it from all reports and the budgets for pre-cutoff months.
    """
    warehouse, [reports] = Warehouse(spark, output_dir), snapshot_sources(
        spark, input_dir, SPEND_REPORTS
    )
    budgets = BudgetSnapshot(BUDGETS.read(spark, input_dir))
    if not warehouse.exists(PacingMart.name):
        initial_budgets = BudgetSnapshot(
            budgets.rows.filter(col("budget_month") < first_cutoff.date())
        )
        PacingMart(warehouse, config, reports, initial_budgets).rebuild()
    return _read_refreshed_mart(PacingMart(warehouse, config, reports, budgets))


def cohort_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    first_cutoff: dt.datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Apply new conversions and campaign labels to the cohort matrix, reassigning users' cohorts."""
    warehouse = Warehouse(spark, output_dir)
    reports, conversions = snapshot_sources(
        spark, input_dir, SPEND_REPORTS, CONVERSIONS
    )
    campaigns = CampaignsMart(warehouse, config, reports).refresh()
    mart = CohortsMart(warehouse, config, conversions, campaigns)
    mart.as_of(first_cutoff).build_if_missing()
    return _read_refreshed_mart(mart)


def mmm_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    first_cutoff: dt.datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Refresh the performance fact, then the MMM features, returning each row's previous revenue."""
    warehouse = Warehouse(spark, output_dir)
    performance_mart = PerformanceMart(
        warehouse,
        config,
        *snapshot_sources(spark, input_dir, SPEND_REPORTS, CONVERSIONS)
    )
    performance_mart.as_of(first_cutoff).build_if_missing()
    MixMart(warehouse, config).build_if_missing()
    performance_mart.refresh()
    return refresh_mix(warehouse, config)


def refresh_mix(
    warehouse: Warehouse, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Refresh the MMM features from the stored performance fact without reading raw tables."""
    return _read_refreshed_mart(MixMart(warehouse, config))
