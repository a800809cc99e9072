"""Unmaterialized input views shared by many jobs. Spark prunes the columns a job does not use."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import MarketingConfig
from funnelmart.operators.campaigns import dim_campaigns
from funnelmart.operators.performance import compute_report_metrics, compute_win_metrics
from funnelmart.session import run_concurrently
from funnelmart.sources.deliveries import Snapshot
from funnelmart.sources.raw import CONVERSIONS, SPEND_REPORTS, RawTable


def snapshot_sources(
    spark: SparkSession, input_dir: str, *tables: RawTable
) -> list[Snapshot]:
    """Take a snapshot of each raw table, concurrently."""
    snapshot_tasks = (
        partial(Snapshot.take, spark, input_dir, table) for table in tables
    )
    return run_concurrently(spark, *snapshot_tasks)


def read_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each campaign's channel directly from the raw spend reports."""
    return dim_campaigns(SPEND_REPORTS.read(spark, input_dir)).select(
        "campaign_id", "channel"
    )


def read_performance(
    spark: SparkSession, input_dir: str, config: MarketingConfig
) -> DataFrame:
    """Compute the performance fact table from the raw tables, without its rolling average."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    conversions = CONVERSIONS.read(spark, input_dir)
    return compute_report_metrics(reports, conversions, config)


def read_win_metrics(
    spark: SparkSession, input_dir: str, config: MarketingConfig
) -> DataFrame:
    """Compute the subset of ``read_performance`` metrics that needs only won conversions."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    conversions = CONVERSIONS.read(spark, input_dir)
    return compute_win_metrics(reports, conversions, config)
