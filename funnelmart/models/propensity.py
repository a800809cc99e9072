"""Logistic propensity models for opportunity win probability and customer churn."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    ceil,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import bit_mask
from funnelmart.functions.labels import has_status, matches_mix_channel
from funnelmart.models.linear import fit_logistic
from funnelmart.operators.campaigns import attach_channel_to_events
from funnelmart.operators.subscriptions import EVENT_ORDER, MRR, filter_valid_events
from funnelmart.session import materialize

CHURN_HORIZON_DAYS = 90
_RECENT_DAYS = 30


def score_opportunities(
    opportunities: DataFrame,
    campaigns: DataFrame,
    train_before: dt.date,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict each opportunity's win probability, training on deals closed before ``train_before``.

    Only features known at deal creation are used: ICP score, deal size and channel.
    """
    is_closed = col("stage").isin(*config.closed_stages)
    split = (
        when(is_closed & (col("close_date") < train_before), "train")
        .when(is_closed, "eval")
        .otherwise("open")
    )
    features = {
        "fit": col("icp_score") / 100,
        "log_deal_size": log("deal_size"),
        **{
            f"from_{channel.suffix}": when(matches_mix_channel(channel), 1.0).otherwise(
                0.0
            )
            for channel in config.mix_channels
        },
    }
    deals = materialize(
        attach_channel_to_events(opportunities, campaigns, "left").select(
            "opportunity_id",
            split.alias("split"),
            when(is_closed, col("stage") == config.closed_stages.won).alias("is_won"),
            "deal_size",
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    model = fit_logistic(
        deals.filter(col("split") == "train"), list(features), "is_won"
    )
    return deals.select(
        "opportunity_id",
        "split",
        "is_won",
        model.probability().alias("win_probability"),
        (model.probability() * col("deal_size")).alias("expected_value"),
    )


def _build_customer_snapshots(
    events: DataFrame, cutoff: dt.date, config: MarketingConfig
) -> DataFrame:
    """Build point-in-time snapshots of paying customers, labelled with churn within the horizon.

    Snapshot 0 is taken at the cutoff, and snapshot n is n horizons before it, going back to the
    customer's earliest event.
    """
    horizons_back = ceil(
        datediff(lit(cutoff), "status_change_date") / CHURN_HORIZON_DAYS
    )
    snapshots = sequence(lit(0), greatest(horizons_back.cast("int"), lit(0)))
    snapshot_date = lit(cutoff) - col("snapshot") * CHURN_HORIZON_DAYS
    days_ahead = col("days_ahead")
    is_past = days_ahead < 0
    is_churn = has_status(config.statuses.churned)
    return (
        filter_valid_events(events)
        .withColumn("snapshot", explode(snapshots))
        .withColumn("days_ahead", datediff("status_change_date", snapshot_date))
        .filter(is_past | (is_churn & (days_ahead < CHURN_HORIZON_DAYS)))
        .groupBy("user_id", "snapshot")
        .agg(
            F.max(when(is_past, struct(*EVENT_ORDER))).alias("state"),
            bool_or(is_past & is_churn).alias("churned_before"),
            bool_or(~is_past).alias("churned"),
            (-F.min(days_ahead)).alias("tenure_days"),
        )
        .select("*", "state.*")
        .filter((col(MRR) > 0) & ~is_churn)
    )


def _count_login_days(logins: DataFrame, cutoff: dt.date) -> DataFrame:
    """Count distinct login days per user and snapshot, in the last 30 days and the 60 before them."""
    days_back = datediff(lit(cutoff), col("login_at").cast("date")) - 1
    day_offset = days_back % CHURN_HORIZON_DAYS

    def count_distinct_days(start: int, end: int) -> Column:
        return bit_count(
            bit_or(when(day_offset.between(start, end), bit_mask(day_offset - start)))
        )

    return (
        logins.filter(days_back >= 0)
        .groupBy(
            "user_id",
            floor(days_back / CHURN_HORIZON_DAYS).cast("int").alias("snapshot"),
        )
        .agg(
            count_distinct_days(0, _RECENT_DAYS - 1).alias("recent_logins"),
            count_distinct_days(_RECENT_DAYS, CHURN_HORIZON_DAYS - 1).alias(
                "earlier_logins"
            ),
        )
    )


def score_churn_risk(
    events: DataFrame,
    logins: DataFrame,
    cutoff: dt.date,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict the 90-day churn probability of each paying customer as of the cutoff.

    The model trains on all earlier snapshots, whose horizons end before the cutoff, so later data
    never leaks into a prediction. ``churned`` holds the actual outcome, for model evaluation.
    """
    features = {
        "is_at_risk": has_status(config.statuses.at_risk),
        "has_expanded": has_status(config.statuses.expanded),
        "churned_before": col("churned_before"),
        "log_mrr": log(MRR),
        "log_tenure": log1p("tenure_days"),
        "log_recent_logins": log1p(zeroifnull("recent_logins")),
        "log_earlier_logins": log1p(zeroifnull("earlier_logins")),
    }
    output_cols = ["user_id", "customer_status", col(MRR).alias("mrr"), "churned"]
    customers = materialize(
        _build_customer_snapshots(events, cutoff, config)
        .join(_count_login_days(logins, cutoff), ["user_id", "snapshot"], "left")
        .select(
            *output_cols,
            "snapshot",
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
    )
    model = fit_logistic(customers.filter("snapshot > 0"), list(features), "churned")
    scored_df = customers.filter("snapshot = 0").withColumn(
        "churn_probability", model.probability()
    )
    return scored_df.drop("snapshot", *features)
