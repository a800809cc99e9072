"""Streaming jobs for spend reports."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.operators.budgets import CAMPAIGN_MONTH_KEY
from funnelmart.operators.pacing import get_current_alerts
from funnelmart.sources.raw import BUDGETS, SPEND_REPORTS
from funnelmart.sources.warehouse import Warehouse
from funnelmart.streaming.sinks import AVAILABLE_NOW, StreamOptions, upsert_stream

ALERTS_TABLE = "live_pacing_alerts"


def stream_pacing_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the pacing alert for each campaign and month as spend reports arrive."""
    warehouse = Warehouse(spark, output_dir)
    reports_df = SPEND_REPORTS.stream(spark, input_dir, options.files_per_batch)
    alerts_df = get_current_alerts(reports_df, BUDGETS.read(spark, input_dir), config)
    return upsert_stream(
        alerts_df, warehouse, ALERTS_TABLE, CAMPAIGN_MONTH_KEY, options
    )
