"""Sessionize touches, and find the last touch before each conversion.

Both results support incremental updates, including late and out-of-order data.
"""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from funnelmart.functions.columns import all_not_null
from funnelmart.functions.dates import timestamp_ntz_literal
from funnelmart.operators.joins import lookup_join
from funnelmart.operators.journeys import TOUCH_ORDER
from funnelmart.operators.skew import (
    HotKeys,
    repartition_unless_skewed,
    get_rows_per_task,
)

SESSION_KEY = ["user_id", "session_start"]
MATCH_KEY = ["conversion_id", "conversion_date", "user_id"]
ENTRY_TOUCH = "entry_touchpoint_id"
IS_ABSORBED = "is_absorbed"


def touches_to_sessions(touches: DataFrame) -> DataFrame:
    """Convert each touch with a non-null user into a single-touch session. Supports streaming."""
    return touches.filter(isnotnull("user_id")).select(
        "user_id",
        col("touched_at").alias("session_start"),
        col("touched_at").alias("session_end"),
        lit(1).cast("long").alias("touches"),
        col("campaign_id").alias("entry_campaign_id"),
        col("landing_url").alias("entry_url"),
        col("touchpoint_id").alias(ENTRY_TOUCH),
    )


def _merge_within_time_buckets(sessions: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge each user's new sessions that start in the same fixed time bucket of length ``gap``.

    A bucket cannot contain a full inactivity gap, or the starts of two existing sessions. The merge
    is therefore lossless, and leaves at most two rows per user and bucket.
    """
    elapsed = col("session_start") - timestamp_ntz_literal(dt.datetime.min)
    entry_touch = struct("session_start", ENTRY_TOUCH, "entry_campaign_id", "entry_url")
    return (
        sessions.groupBy("user_id", call_function("div", elapsed, lit(gap)), "is_new")
        .agg(
            F.min(entry_touch).alias("entry"),
            F.max("session_end").alias("session_end"),
            F.sum("touches").alias("touches"),
        )
        .select("*", "entry.*")
        .select(sessions.columns)
    )


def compute_session_changes(
    existing_sessions: DataFrame, new_sessions: DataFrame, gap: dt.timedelta
) -> DataFrame:
    """Return the sessions created, extended or merged by new ``touches_to_sessions`` rows.

    Duplicate rows count once. An existing session that was merged into another is returned with
    ``is_absorbed`` set. Hot users are pre-aggregated into time buckets, which removes the skew.
    """
    is_absorbed = col(IS_ABSORBED)
    is_new = col("is_new")
    sessions = existing_sessions.withColumn("is_new", lit(False)).unionByName(
        new_sessions.withColumn("is_new", lit(True))
    )
    hot_keys = HotKeys.measure(
        sessions, ["user_id"], get_rows_per_task(sessions.sparkSession)
    )
    if hot_keys:
        hot_df = sessions.filter(hot_keys.is_hot).distinct()
        sessions = sessions.filter(~hot_keys.is_hot).unionByName(
            _merge_within_time_buckets(hot_df, gap)
        )
    sessions = repartition_unless_skewed(
        sessions, ["user_id"], replace(hot_keys, splits={})
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("session_start", ENTRY_TOUCH)
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("session_start") - max_previous_end <= gap
    session_window = Window.partitionBy("user_id", "session")
    return (
        sessions.withColumn(IS_ABSORBED, is_within_gap.eqNullSafe(True))
        .withColumn("session", count_if(~is_absorbed).over(user_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "touches": F.sum("touches").over(session_window),
                "has_changed": bool_or(is_new).over(session_window),
            }
        )
        .filter(col("has_changed") & ~(is_absorbed & is_new))
        .select(*new_sessions.columns, IS_ABSORBED)
    )


def build_user_timeline(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """Union conversions and campaign touches into one table by user and date. Supports streaming."""
    conversion_events = conversions.filter(all_not_null(*MATCH_KEY)).select(
        "user_id", col("conversion_date").alias("date"), "conversion_id"
    )
    touch_events = touches.filter(all_not_null("user_id", "campaign_id")).select(
        "user_id",
        col("touched_at").cast("date").alias("date"),
        struct(*TOUCH_ORDER, "campaign_id").alias("touch"),
    )
    return conversion_events.unionByName(touch_events, allowMissingColumns=True)


def get_affected_date_ranges(new_events: DataFrame, lookback_days: int) -> DataFrame:
    """Return each user's ``first`` and ``last`` conversion date that new timeline rows may affect."""
    return new_events.groupBy("user_id").agg(
        F.min("date").alias("first"), (F.max("date") + lookback_days).alias("last")
    )


def filter_history_to_ranges(
    history: DataFrame, date_ranges: DataFrame, lookback_days: int
) -> DataFrame:
    """Keep conversions within ``get_affected_date_ranges``, and all touches that could match them."""
    earliest_date = col("first") - when(isnull("touch"), 0).otherwise(lookback_days)
    return (
        lookup_join(history, date_ranges, ["user_id"])
        .filter(col("date").between(earliest_date, col("last")))
        .select(history.columns)
    )


def match_last_touch(timeline: DataFrame, lookback_days: int) -> DataFrame:
    """Match each distinct conversion to its last touch within the lookback window.

    ``timeline`` is the output of ``build_user_timeline``. The latest touch is forward-filled per
    user, which avoids a range join of conversions and touches. For hot users, the forward fill runs
    over one row per day and is then joined back to their conversions.
    """
    latest_touch = F.max("touch").over(Window.partitionBy("user_id").orderBy("date"))
    if hot_keys := HotKeys.measure(timeline, ["user_id"]):
        non_hot_df, hot_df = hot_keys.separate(timeline)
        join_keys = ["user_id", "date"]
        daily_touches = hot_df.groupBy(*join_keys).agg(F.max("touch").alias("touch"))
        filled_df = non_hot_df.withColumn("touch", latest_touch).unionByName(
            lookup_join(
                hot_df.drop("touch"),
                daily_touches.withColumn("touch", latest_touch),
                join_keys,
                hot=hot_keys,
            )
        )
    else:
        filled_df = timeline.withColumn("touch", latest_touch)
    is_within_lookback = (
        datediff("date", col("touch.touched_at").cast("date")) <= lookback_days
    )
    conversions = filled_df.filter(isnotnull("conversion_id")).distinct()
    return conversions.withColumn(
        "touch", when(is_within_lookback, col("touch"))
    ).select(
        "conversion_id",
        col("date").alias("conversion_date"),
        "user_id",
        "touch.touchpoint_id",
        "touch.touched_at",
        col("touch.campaign_id").alias("touch_campaign_id"),
    )
