"""Journeys: the marketing touches that led to each won deal.

A buyer is either a user or an account. A win's journey consists of the buyer's distinct touches
that have a campaign, from the day after their previous win through the day of this one. Wins on
the same day share a journey, so journeys are keyed by ``buyer`` and ``win_date``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    flatten,
    get,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null, array_ceiling_search
from funnelmart.functions.labels import is_win
from funnelmart.functions.money import money_sum
from funnelmart.operators.campaigns import attach_channel_to_events
from funnelmart.operators.groups import SLICE_COLUMN, slice_hot_groups
from funnelmart.operators.joins import lookup_join, semi_join
from funnelmart.operators.skew import HotKeys, repartition_unless_skewed
from funnelmart.session import materialize

JOURNEY_KEY = ["buyer", "win_date"]
TOUCH_ORDER = ["touched_at", "touchpoint_id"]
PATH_SEPARATOR = " > "

# Paths of buyers with more events than this are assembled from slices, regardless of table size.
_MAX_UNSPLIT_JOURNEY_ROWS = 250_000


def _assign_touches_to_journeys(
    touches: DataFrame, wins: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the touches that belong to a journey, each with that journey's ``win_date``.

    Each buyer's win dates are collected into a sorted array, with at most one entry per calendar
    day, which is searched for each touch's next win. This avoids a many-to-many join to the wins.
    """
    buyer_win_dates = (
        wins.filter(all_not_null(*JOURNEY_KEY))
        .groupBy("buyer")
        .agg(sort_array(collect_set("win_date")).alias("win_dates"))
    )
    touch_date = col("touched_at").cast("date")
    win_dates = col("win_dates")
    return (
        lookup_join(touches, buyer_win_dates, ["buyer"], hot=hot)
        .filter(touch_date <= element_at(win_dates, -1))
        .select(
            *touches.columns,
            array_ceiling_search(win_dates, touch_date).alias("win_date"),
        )
    )


def build_journey_events(
    conversions: DataFrame,
    touches: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    buyer_column: str = "user_id",
    max_rows: float = math.inf,
) -> tuple[DataFrame, HotKeys]:
    """Return a table of all wins and their deduplicated journey touches, plus the hot buyer keys.

    Rows with a null ``touchpoint_id`` hold one journey's ``wins`` and ``revenue`` for the campaign
    recorded on those conversions. Wins with no buyer or date have a null in their key.
    Buyers with more than ``max_rows`` events are always treated as hot keys.
    """
    wins = conversions.filter(is_win(config)).select(
        col(buyer_column).alias("buyer"),
        col("conversion_date").alias("win_date"),
        "campaign_id",
        "revenue",
    )
    valid_touches = touches.filter(all_not_null(buyer_column, "campaign_id")).select(
        col(buyer_column).alias("buyer"), *TOUCH_ORDER, "campaign_id"
    )
    hot = HotKeys.measure(
        wins.select("buyer").union(valid_touches.select("buyer")), ["buyer"], max_rows
    )
    events = wins.unionByName(
        _assign_touches_to_journeys(valid_touches, wins, hot), allowMissingColumns=True
    )
    deduplicated = (
        repartition_unless_skewed(events, JOURNEY_KEY, hot)
        .groupBy(*JOURNEY_KEY, *TOUCH_ORDER, "campaign_id")
        .agg(
            count_if(isnull("touchpoint_id")).alias("wins"),
            money_sum("revenue").alias("revenue"),
        )
    )
    # Materialize because splitting hot journeys scans the events more than once.
    return (materialize(deduplicated) if hot else deduplicated), hot


def _drop_consecutive_duplicates(steps: Column) -> Column:
    """Remove array elements that equal the preceding element."""
    return F.filter(steps, lambda step, i: ~step.eqNullSafe(get(steps, i - 1)))


def _merge_segments(
    grouped_segments: GroupedData, order_by: Sequence[str]
) -> DataFrame:
    """Concatenate each group's journey segments, in order, into a single segment."""
    segment = when(size("steps") > 0, struct(*order_by, "steps"))
    sorted_segments = sort_array(collect_list(segment))
    return grouped_segments.agg(
        flatten(sorted_segments["steps"]).alias("steps"),
        F.sum("touches").alias("touches"),
        F.sum("wins").alias("wins"),
        money_sum("revenue").alias("revenue"),
    ).withColumn("steps", _drop_consecutive_duplicates(col("steps")))


def _count_paths(journeys: DataFrame) -> DataFrame:
    """Aggregate complete journeys into wins, revenue and mean touch count per path."""
    touches, wins = col("touches"), col("wins")
    return (
        journeys.filter(touches > 0)
        .groupBy(array_join("steps", PATH_SEPARATOR).alias("path"))
        .agg(
            F.sum(wins).alias("wins"),
            money_sum("revenue").alias("revenue"),
            (F.sum(touches * wins.cast("double")) / F.sum(wins)).alias("mean_touches"),
        )
    )


def _compute_path_lengths(segments: DataFrame) -> DataFrame:
    """Compute each journey's ``wins`` and path ``length`` without building the full path string."""
    first_step = try_element_at("steps", lit(1))
    segment_stats = segments.select(
        *JOURNEY_KEY,
        SLICE_COLUMN,
        "wins",
        length(array_join("steps", PATH_SEPARATOR)).alias("length"),
        first_step.alias("first"),
        try_element_at("steps", lit(-1)).alias("last"),
    )
    previous_step = lag("last").over(
        Window.partitionBy(*JOURNEY_KEY).orderBy(SLICE_COLUMN)
    )
    boundary_adjustment = (
        when(previous_step == col("first"), -length("first"))
        .when(previous_step.isNotNull(), len(PATH_SEPARATOR))
        .otherwise(0)
    )
    return (
        segment_stats.withColumn("length", col("length") + boundary_adjustment)
        .groupBy(*JOURNEY_KEY)
        .agg(F.sum("length").alias("length"), F.sum("wins").alias("wins"))
    )


def _assemble_candidate_journeys(segments: DataFrame, top: int) -> DataFrame:
    """Reassemble sliced journeys, pruning those whose path cannot rank among the ``top`` paths.

    A sliced journey's path can be too long to build as a string. Identical paths have the same
    length, so the total wins of all journeys of that length are an upper bound on a path's wins.
    It is kept only if that bound reaches the lowest win count among the top unsliced paths.
    """
    unsliced = segments.filter(isnull(SLICE_COLUMN)).drop(SLICE_COLUMN)
    top_paths = _count_paths(unsliced).orderBy(desc("wins")).limit(top)
    min_wins = top_paths.agg(
        when(count("*") == top, F.min("wins")).otherwise(0)
    ).scalar()
    lengths = materialize(_compute_path_lengths(segments))
    wins_by_length = lengths.groupBy("length").agg(F.sum("wins").alias("wins"))
    candidates = semi_join(
        lengths, wins_by_length.filter(col("wins") >= min_wins), ["length"]
    )
    candidate_segments = semi_join(
        segments.filter(isnotnull(SLICE_COLUMN)), candidates, JOURNEY_KEY
    )
    return unsliced.unionByName(
        _merge_segments(candidate_segments.groupBy(*JOURNEY_KEY), [SLICE_COLUMN])
    )


def get_top_paths(
    conversions: DataFrame,
    touches: DataFrame,
    campaigns: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    top: int = 100,
) -> DataFrame:
    """Return the channel paths with the most wins, counting consecutive repeats as one step."""
    events, hot = build_journey_events(
        conversions, touches, config, max_rows=_MAX_UNSPLIT_JOURNEY_ROWS
    )
    # Detect hot campaigns on the inputs to avoid computing the events twice.
    campaign_ids = touches.select("campaign_id").union(
        conversions.select("campaign_id")
    )
    hot_campaigns = HotKeys.measure(campaign_ids, ["campaign_id"])
    is_touch = isnotnull("touchpoint_id")
    channel = col("name")
    channel_events = attach_channel_to_events(
        events, campaigns, "left", hot_campaigns
    ).select(
        *JOURNEY_KEY,
        *TOUCH_ORDER,
        when(is_touch, coalesce("channel", lit("Unknown"))).alias("name"),
        is_touch.cast("int").alias("touches"),
        "wins",
        "revenue",
    )
    # Emit a step only when the channel changes, so repeats are never collected into an array.
    previous_channel = lag(channel).over(
        Window.partitionBy(*JOURNEY_KEY, SLICE_COLUMN).orderBy(*TOUCH_ORDER)
    )
    steps = array_repeat(
        channel, (is_touch & ~channel.eqNullSafe(previous_channel)).cast("int")
    )
    slices = slice_hot_groups(channel_events, JOURNEY_KEY, TOUCH_ORDER, hot).withColumn(
        "steps", steps
    )
    journeys = _merge_segments(slices.groupBy(*JOURNEY_KEY, SLICE_COLUMN), TOUCH_ORDER)
    if hot:
        journeys = _assemble_candidate_journeys(materialize(journeys), top)
    sort_order = [desc("wins"), asc("path")]
    rank = row_number().over(Window.orderBy(*sort_order)).cast("long")
    return (
        _count_paths(journeys)
        .orderBy(*sort_order)
        .limit(top)
        .select(rank.alias("rank"), "*")
    )
