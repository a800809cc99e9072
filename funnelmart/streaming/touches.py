"""Streaming jobs for touchpoints.

Spark's session windows and stream-stream joins need a watermark, which would drop late touches.
These jobs keep their history in tables partitioned by month instead. Each micro-batch reads only
the partitions around its dates and recomputes only the affected users.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from funnelmart.functions.dates import month_start
from funnelmart.operators import visits
from funnelmart.operators.calendars import build_calendar_grid
from funnelmart.operators.joins import semi_join
from funnelmart.session import write_scratch
from funnelmart.sources.raw import CONVERSIONS, TOUCHPOINTS
from funnelmart.sources.warehouse import Warehouse, month_partition_expr
from funnelmart.streaming.sinks import (
    AVAILABLE_NOW,
    StreamOptions,
    append_idempotent,
    build_batch_bookmark,
    filter_new_rows,
    run_stream,
)

SESSIONS_TABLE = "live_touch_sessions"
SEEN_TOUCHES_TABLE = "live_touch_sessions_seen"
MATCHES_TABLE = "live_last_touch"
TIMELINE_TABLE = "live_last_touch_timeline"

_MATCHES_SCHEMA = (
    "conversion_id bigint, conversion_date date, user_id string, touchpoint_id bigint, "
    "touched_at timestamp_ntz, touch_campaign_id bigint"
)

# Session length is unbounded. The few that span months go in a partition that every batch reads.
_CROSS_MONTH_PARTITION = "across"
_SESSION_PARTITION_EXPR = (
    f"if({month_partition_expr('session_start')} = {month_partition_expr('session_end')}, "
    f"{month_partition_expr('session_start')}, '{_CROSS_MONTH_PARTITION}')"
)


def _get_month_partitions(df: DataFrame, start: Column, end: Column) -> set[str]:
    """Return the month partitions that overlap any row's ``start`` to ``end`` range."""
    bounds = (month_start(bound.cast("date")) for bound in (start, end))
    ranges_df = df.select(*bounds).toDF("first", "last").distinct()
    months_df = build_calendar_grid(ranges_df, col("first"), col("last"), "month")
    return {
        month
        for (month,) in months_df.selectExpr(month_partition_expr("date"))
        .distinct()
        .collect()
    }


def stream_touch_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    gap: dt.timedelta = dt.timedelta(minutes=30),
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each user's touches incrementally, keeping the entry campaign and landing page."""
    warehouse = Warehouse(spark, output_dir)
    touches_df = TOUCHPOINTS.stream(spark, input_dir, options.files_per_batch)
    incoming_df = visits.touches_to_sessions(touches_df)
    warehouse.create_if_missing(
        SESSIONS_TABLE, incoming_df.schema, _SESSION_PARTITION_EXPR
    )
    seen_df = incoming_df.select(visits.ENTRY_TOUCH, "session_start")
    warehouse.create_if_missing(
        SEEN_TOUCHES_TABLE, seen_df.schema, month_partition_expr("session_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = filter_new_rows(
            batch_df, warehouse, SEEN_TOUCHES_TABLE, visits.ENTRY_TOUCH
        )
        if warehouse.bookmark(SESSIONS_TABLE) != build_batch_bookmark(batch_id):
            start = col("session_start")
            partitions = {
                _CROSS_MONTH_PARTITION,
                *_get_month_partitions(new_df, start - gap, start + gap),
            }
            existing_df = semi_join(
                warehouse.read(SESSIONS_TABLE, partitions), new_df, ["user_id"]
            )
            warehouse.merge(
                SESSIONS_TABLE,
                visits.compute_session_changes(existing_df, new_df, gap),
                visits.SESSION_KEY,
                delete_when=col(visits.IS_ABSORBED),
                bookmark=build_batch_bookmark(batch_id),
            )
        # Record the IDs last, so a batch replayed after an earlier failure still sees them as new.
        append_idempotent(
            warehouse, SEEN_TOUCHES_TABLE, new_df.select(seen_df.columns), batch_id
        )

    sessions_df = run_stream(
        incoming_df, warehouse, SESSIONS_TABLE, process_batch, options
    )
    return sessions_df.drop(visits.ENTRY_TOUCH)


def stream_last_touch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lookback_days: int = 30,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain last-touch attribution for each conversion, regardless of event arrival order."""
    warehouse = Warehouse(spark, output_dir)
    timeline_df = visits.build_user_timeline(
        CONVERSIONS.stream(spark, input_dir, options.files_per_batch),
        TOUCHPOINTS.stream(spark, input_dir, options.files_per_batch),
    )
    warehouse.create_if_missing(
        TIMELINE_TABLE, timeline_df.schema, month_partition_expr("date")
    )
    warehouse.create_if_missing(MATCHES_TABLE, StructType.fromDDL(_MATCHES_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df
        if warehouse.folders(TIMELINE_TABLE):
            ranges_df = write_scratch(
                visits.get_affected_date_ranges(batch_df, lookback_days)
            )
            partitions = _get_month_partitions(
                ranges_df, col("first") - lookback_days, col("last")
            )
            existing_df = warehouse.read(TIMELINE_TABLE, partitions)
            history_df = visits.filter_history_to_ranges(
                existing_df, ranges_df, lookback_days
            )
            events_df = batch_df.unionByName(write_scratch(history_df))
        matches_df = visits.match_last_touch(events_df, lookback_days)
        warehouse.merge(MATCHES_TABLE, matches_df, visits.MATCH_KEY)
        append_idempotent(warehouse, TIMELINE_TABLE, batch_df, batch_id)

    return run_stream(timeline_df, warehouse, MATCHES_TABLE, process_batch, options)
