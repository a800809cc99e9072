"""Markov attribution: weight channels by removal effect, the share of wins lost without them.

Spark aggregates touches into channel-to-channel transition counts. The resulting square linear
system has one equation per channel and is solved in tiles, so it supports any number of channels.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null
from funnelmart.functions.labels import is_win
from funnelmart.operators.campaigns import attach_channel_to_events
from funnelmart.operators.groups import with_lookback_columns
from funnelmart.operators.joins import lookup_join
from funnelmart.operators.journeys import TOUCH_ORDER
from funnelmart.operators.skew import HotKeys
from funnelmart.operators.tiled_chain import STATES_PER_TILE, compute_expected_visits
from funnelmart.session import write_scratch


def count_channel_transitions(
    conversions: DataFrame,
    touches: DataFrame,
    campaigns: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count transitions from ``origin`` to ``channel``, both overall and for users with a win.

    A null origin marks the start of a user's path. A path ends on the day of the user's first win.
    """

    def build_lag_columns(user_window: WindowSpec) -> dict[str, Column]:
        return {
            "origin": lag("channel").over(user_window),
            "previous_id": lag("touchpoint_id").over(user_window),
        }

    valid_touches = touches.filter(all_not_null("user_id", "campaign_id"))
    valid_touches = valid_touches.select("user_id", *TOUCH_ORDER, "campaign_id")
    hot = HotKeys.measure(valid_touches, ["user_id"])
    channel_touches = attach_channel_to_events(valid_touches, campaigns, "inner").drop(
        "campaign_id"
    )
    # Duplicate touches are adjacent after sorting, so deduplicating needs no extra shuffle.
    transitions = with_lookback_columns(
        channel_touches, ["user_id"], TOUCH_ORDER, 1, build_lag_columns, hot
    ).filter(~col("touchpoint_id").eqNullSafe(col("previous_id")))
    first_wins = (
        conversions.filter(is_win(config) & all_not_null("user_id", "conversion_date"))
        .groupBy("user_id")
        .agg(F.min("conversion_date").alias("won_on"))
    )
    won_on = col("won_on")
    return (
        lookup_join(transitions, first_wins, ["user_id"], "left", hot)
        .filter(won_on.isNull() | (col("touched_at").cast("date") <= won_on))
        .groupBy("origin", "channel")
        .agg(count("*").alias("steps"), count(won_on).alias("winning_steps"))
    )


def _aggregate_channel_totals(transitions: DataFrame) -> DataFrame:
    """Count each channel's touches, the paths starting there and the winning paths ending there."""
    starts = when(isnull("origin"), col("steps")).otherwise(0)
    incoming = transitions.select(
        "channel", "steps", starts.alias("starts"), "winning_steps"
    )
    outgoing = transitions.select("origin", lit(0), lit(0), -col("winning_steps"))
    return (
        incoming.union(outgoing.filter(isnotnull("origin")))
        .groupBy("channel")
        .agg(
            F.sum("steps").alias("touches"),
            F.sum("starts").alias("starts"),
            F.sum("winning_steps").alias("wins"),
        )
    )


def compute_removal_effects(
    transitions: DataFrame, tile_states: int = STATES_PER_TILE
) -> DataFrame:
    """Compute each channel's removal effect and attributed wins from ``count_channel_transitions``.

    Removing a channel loses the paths that would reach it and then win. The chain's expected visits
    to each state match the observed paths, so the number of paths that reach a channel is its touch
    count divided by the expected visits to it when starting from that channel.
    """
    transitions = write_scratch(transitions)
    channels = write_scratch(_aggregate_channel_totals(transitions))
    total_paths, total_wins = channels.agg(F.sum("starts"), F.sum("wins")).first()
    # A null target represents the absorbing win state.
    edges = transitions.select("origin", col("channel").alias("target"), "steps").union(
        channels.select("channel", lit(None), "wins")
    )
    transition_probs = edges.join(
        channels.withColumnRenamed("channel", "origin"), "origin"
    ).select("origin", "target", (col("steps") / col("touches")).alias("chance"))
    visits = compute_expected_visits(transition_probs, tile_states).withColumnRenamed(
        "state", "channel"
    )
    lost_wins = col("touches") / col("own_visits") * greatest("final_visits", lit(0.0))
    losses = write_scratch(
        channels.join(visits, "channel").withColumn("lost", lost_wins)
    )
    lost_wins = col("lost")
    total_wins = lit(total_wins).cast("double")
    return losses.select(
        "channel",
        "touches",
        (total_wins / total_paths).alias("win_probability"),
        (greatest(total_wins - lost_wins, lit(0.0)) / total_paths).alias(
            "probability_without"
        ),
        try_divide(least(lost_wins, total_wins), total_wins).alias("removal_effect"),
        try_divide(total_wins * lost_wins, losses.agg(F.sum(lost_wins)).scalar()).alias(
            "attributed_wins"
        ),
    )
