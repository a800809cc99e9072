"""Classify channels, conversion types and customer statuses using the configured labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig, MixChannel
from funnelmart.functions.columns import case_when

# Values of the channel_spend_type column.
ZERO_COST = "Zero-Cost"
BURSTY = "Bursty"
PAID = "Paid"


def paid_channel_flag(config: MarketingConfig = DEFAULT_CONFIG) -> Column:
    """Return false for a zero-cost ``channel``. Null and unknown channels are treated as paid."""
    return when(col("channel").isin(*config.zero_cost_channels), False).otherwise(True)


def channel_spend_type(config: MarketingConfig = DEFAULT_CONFIG) -> Column:
    """Classify ``channel`` as zero-cost, bursty or paid (regular daily spend)."""
    channel = col("channel")
    return (
        when(channel.isin(*config.zero_cost_channels), ZERO_COST)
        .when(channel.isin(*config.bursty_channels), BURSTY)
        .otherwise(PAID)
    )


def matches_mix_channel(channel: MixChannel) -> Column:
    """Return whether the ``channel`` column matches the given marketing-mix channel."""
    label = col("channel")
    return (
        label.startswith(channel.label) if channel.by_prefix else label == channel.label
    )


def is_win(config: MarketingConfig = DEFAULT_CONFIG) -> Column:
    """Return whether ``conversion_type`` is a won deal, using a null-safe comparison."""
    return col("conversion_type").eqNullSafe(config.funnel.won)


def won_revenue(config: MarketingConfig = DEFAULT_CONFIG) -> Column:
    """Return ``revenue`` for won deals and null otherwise."""
    return when(is_win(config), col("revenue"))


def funnel_stage_columns(config: MarketingConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Derive the win flag and stage order from ``conversion_type``. Non-funnel types have null order."""
    conversion_type = col("conversion_type")
    stage_order = case_when(
        (conversion_type == stage, position)
        for position, stage in enumerate(config.funnel, 1)
    )
    return {
        "is_closed_won": is_win(config),
        "funnel_stage_order": stage_order.cast("long"),
    }


def has_status(status: str) -> Column:
    """Return whether ``customer_status`` equals ``status``, using a null-safe comparison."""
    return col("customer_status").eqNullSafe(status)


def crm_segment_columns(config: MarketingConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Derive the paying-customer flag and customer segment from ``customer_status``.

    Only the free tier is non-paying. The flag reflects the plan type, so it stays true after churn.
    """
    statuses = config.statuses
    segments = {
        statuses.churned: "Lost",
        statuses.upgraded: "Expansion",
        statuses.free: "Free",
    }
    cases = [(has_status(status), segment) for status, segment in segments.items()]
    return {
        "is_paying_customer": ~has_status(statuses.free),
        "customer_segment": case_when(cases, otherwise="Unknown"),
    }
