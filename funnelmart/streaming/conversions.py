"""Streaming jobs for conversions and CRM events.

Late-arriving rows are never dropped, so results do not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null
from funnelmart.functions.labels import won_revenue
from funnelmart.functions.money import money_sum
from funnelmart.operators.cohorts import compute_user_acquisition
from funnelmart.operators.performance import aggregate_daily_funnel
from funnelmart.operators.staging import stage_conversions
from funnelmart.operators.subscriptions import customer_status
from funnelmart.sources.raw import CONVERSIONS, CRM_EVENTS
from funnelmart.sources.warehouse import Warehouse, month_partition_expr
from funnelmart.streaming.sinks import (
    AVAILABLE_NOW,
    StreamOptions,
    append_idempotent,
    filter_new_rows,
    run_stream,
    upsert_stream,
)

FUNNEL_TABLE = "live_daily_funnel"
CONVERSIONS_TABLE = "live_conversions"
QUARANTINE_TABLE = "live_conversions_quarantine"
ACQUISITION_TABLE = "live_user_acquisition"
STATUS_TABLE = "live_customer_status"


def stream_daily_funnel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain funnel counts and won revenue per day and campaign."""
    warehouse = Warehouse(spark, output_dir)
    funnel_df = aggregate_daily_funnel(
        CONVERSIONS.stream(spark, input_dir, options.files_per_batch), config
    )
    keys = ["conversion_date", "campaign_id"]
    return upsert_stream(funnel_df, warehouse, FUNNEL_TABLE, keys, options)


def stream_conversion_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Stage and deduplicate conversions, quarantining rows with a null ID or date.

    Duplicates can arrive months later, so each batch is deduplicated against the target table.
    Using ``dropDuplicates`` would keep a second copy of that table in the state store.
    """
    warehouse = Warehouse(spark, output_dir)
    conversions_df = CONVERSIONS.with_load_time.stream(
        spark, input_dir, options.files_per_batch
    )
    schema = stage_conversions(conversions_df, config).schema
    warehouse.create_if_missing(
        CONVERSIONS_TABLE, schema, month_partition_expr("conversion_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(~all_not_null("conversion_id", "conversion_date"))
        append_idempotent(warehouse, QUARANTINE_TABLE, invalid_df, batch_id)
        staged_df = stage_conversions(batch_df, config)
        new_df = filter_new_rows(
            staged_df, warehouse, CONVERSIONS_TABLE, "conversion_id"
        )
        append_idempotent(warehouse, CONVERSIONS_TABLE, new_df.distinct(), batch_id)

    return run_stream(
        conversions_df, warehouse, CONVERSIONS_TABLE, process_batch, options
    )


def stream_user_acquisition(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's acquisition details and won revenue, handling late-arriving events."""
    warehouse = Warehouse(spark, output_dir)
    acquisition_df = compute_user_acquisition(
        CONVERSIONS.stream(spark, input_dir, options.files_per_batch),
        conversions=count("*"),
        closed_won_revenue=money_sum(won_revenue(config)),
    )
    return upsert_stream(
        acquisition_df, warehouse, ACQUISITION_TABLE, ["user_id"], options
    )


def stream_customer_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's status and recurring revenue, handling out-of-order events."""
    warehouse = Warehouse(spark, output_dir)
    events_df = CRM_EVENTS.with_load_time.stream(
        spark, input_dir, options.files_per_batch
    )
    status_df = customer_status(events_df, config)
    return upsert_stream(status_df, warehouse, STATUS_TABLE, ["user_id"], options)
