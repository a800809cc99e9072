"""Channel reach and audience overlap, estimated with fixed-size HLL and Theta sketches.

Sketches are partially aggregated before the shuffle, so no stage shuffles user-level rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from funnelmart.functions.columns import all_not_null
from funnelmart.functions.dates import calendar_day_window
from funnelmart.operators.campaigns import attach_channel_to_events

# 2**14 buckets give a standard error of 0.8%, so a 5% error is about six standard errors.
SKETCH_BITS = 14


def _get_channel_touches(touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    # Hash the user IDs because sketches ignore empty strings.
    valid_touches = touches.filter(all_not_null("user_id", "campaign_id")).select(
        "campaign_id",
        col("touched_at").cast("date").alias("date"),
        xxhash64("user_id").alias("user"),
    )
    return attach_channel_to_events(valid_touches, campaigns, "inner")


def estimate_channel_reach(
    touches: DataFrame, campaigns: DataFrame, days: int = 28
) -> DataFrame:
    """Estimate distinct users per channel, daily and over a trailing window of ``days`` days."""
    daily_sketches = (
        _get_channel_touches(touches, campaigns)
        .groupBy("channel", "date")
        .agg(
            count("*").alias("touch_rows"),
            hll_sketch_agg("user", SKETCH_BITS).alias("users"),
        )
    )
    trailing_sketch = hll_union_agg("users").over(
        calendar_day_window("channel").rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "channel",
        "date",
        "touch_rows",
        hll_sketch_estimate("users").alias("approx_daily_users"),
        hll_sketch_estimate(trailing_sketch).alias(f"approx_users_{days}d"),
    )


def estimate_channel_overlap(touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate the audience sizes, union and intersection for each pair of channels."""
    channel_sketches = (
        _get_channel_touches(touches, campaigns)
        .groupBy("channel")
        .agg(theta_sketch_agg("user", SKETCH_BITS).alias("users"))
    )
    following_window = Window.orderBy("channel").rowsBetween(
        1, Window.unboundedFollowing
    )
    channel_pairs = (
        channel_sketches.withColumn(
            "later_channels", collect_list("channel").over(following_window)
        )
        .select(
            col("channel").alias("channel_a"),
            col("users").alias("a"),
            explode("later_channels").alias("channel_b"),
        )
        .join(channel_sketches.toDF("channel_b", "b"), "channel_b")
    )
    users_a = theta_sketch_estimate("a")
    users_b = theta_sketch_estimate("b")
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return channel_pairs.select(
        "channel_a",
        "channel_b",
        users_a.alias("approx_users_a"),
        users_b.alias("approx_users_b"),
        union_size.alias("approx_users_either"),
        least(intersection_size, users_a, users_b).alias("approx_users_both"),
    )
