"""Multi-touch attribution: distribute credit for each won deal across its journey's touches.

The linear model weights all touches equally. The position model gives the first and last touches
a large weight each and splits the remainder among the middle touches. In both models, a win without
a journey is fully credited to the conversion's campaign, so credits sum to the total wins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null, ascii_lower, blank_to_null, total
from funnelmart.functions.dates import month_start
from funnelmart.functions.labels import is_win
from funnelmart.functions.money import money_sum, pence, pence_to_pounds
from funnelmart.operators.groups import last_per_group, with_group_aggregates
from funnelmart.operators.joins import lookup_join
from funnelmart.operators.journeys import JOURNEY_KEY, TOUCH_ORDER, build_journey_events
from funnelmart.session import materialize

LINEAR = "linear"
POSITION = "position"
ATTRIBUTION_MODELS = (LINEAR, POSITION)


def _linear_weight() -> Column:
    return 1 / greatest("touches", lit(1))


def _position_weight(endpoint_weight: float) -> Column:
    touch_count = col("touches")
    is_first_or_last = struct(*TOUCH_ORDER).isin(col("first_touch"), col("last_touch"))
    return (
        when(touch_count <= 2, _linear_weight())
        .when(is_first_or_last, endpoint_weight)
        .otherwise(try_divide(lit(1 - 2 * endpoint_weight), touch_count - 2))
    )


def compute_touch_credits(
    conversions: DataFrame,
    touches: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    buyer: str = "user_id",
    endpoint_weight: float = 0.4,
) -> DataFrame:
    """Return one row per credited touch, or per campaign for wins without a journey.

    ``wins`` and ``revenue`` hold the totals to attribute. The ``linear`` and ``position`` columns
    hold the row's weight under each model.
    """
    events, hot_keys = build_journey_events(conversions, touches, config, buyer)
    is_touch = isnotnull("touchpoint_id")
    touch_sort_key = when(is_touch, struct(*TOUCH_ORDER))
    journey_aggregates = {
        "touches": count("touchpoint_id"),
        "first_touch": F.min(touch_sort_key),
        "last_touch": F.max(touch_sort_key),
        "journey_wins": F.sum("wins"),
        "journey_pence": F.sum(pence("revenue")),
    }
    return (
        with_group_aggregates(events, JOURNEY_KEY, journey_aggregates, hot_keys)
        .filter(is_touch | (col("touches") == 0))
        .select(
            *JOURNEY_KEY,
            "campaign_id",
            when(is_touch, col("journey_wins")).otherwise(col("wins")).alias("wins"),
            when(is_touch, pence_to_pounds("journey_pence"))
            .otherwise(col("revenue"))
            .alias("revenue"),
            _linear_weight().alias(LINEAR),
            _position_weight(endpoint_weight).alias(POSITION),
        )
    )


def _credit_aggregates(model: str) -> list[Column]:
    return [
        F.sum(col(model) * col(measure)).alias(f"credited_{measure}")
        for measure in ("wins", "revenue")
    ]


def aggregate_monthly_credits(credits: DataFrame, model: str) -> DataFrame:
    """Aggregate the output of ``compute_touch_credits`` by win month and campaign for one model."""
    return credits.groupBy(month_start("win_date").alias("month"), "campaign_id").agg(
        *_credit_aggregates(model)
    )


def compare_attribution_models(
    conversions: DataFrame,
    touches: DataFrame,
    reports: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute revenue and ROAS per channel under last-touch, linear and position attribution."""
    campaign_spend = reports.groupBy("campaign_id").agg(
        when(isnotnull("campaign_id"), F.max("channel")).alias("channel"),
        money_sum("spend").alias("spend"),
    )
    last_touch_revenue = (
        conversions.filter(is_win(config))
        .groupBy("campaign_id")
        .agg(money_sum("revenue").alias("last_touch"))
    )
    multi_touch_revenue = (
        compute_touch_credits(conversions, touches, config)
        .groupBy("campaign_id")
        .agg(
            *(
                F.sum(col(model) * col("revenue")).alias(model)
                for model in ATTRIBUTION_MODELS
            )
        )
    )
    channel_totals = (
        campaign_spend.join(last_touch_revenue, "campaign_id", "full")
        .join(multi_touch_revenue, "campaign_id", "full")
        .groupBy("channel")
        .agg(
            money_sum("spend").alias("spend"),
            money_sum("last_touch").alias("last_touch_revenue"),
            *(total(model).alias(f"{model}_revenue") for model in ATTRIBUTION_MODELS),
        )
    )
    return channel_totals.withColumns(
        {
            f"{model}_roas": try_divide(f"{model}_revenue", "spend")
            for model in ("last_touch", *ATTRIBUTION_MODELS)
        }
    )


def map_users_to_accounts(contacts: DataFrame) -> DataFrame:
    """Map each user to an account using the latest company domain in their contact records."""
    contacts_with_account = contacts.withColumn(
        "account", ascii_lower(blank_to_null("company_domain"))
    )
    latest_contacts = last_per_group(
        contacts_with_account.filter(all_not_null("user_id", "account")),
        ["user_id"],
        ["updated_at", "contact_id", "account"],
    )
    return latest_contacts.select("user_id", "account")


def compute_account_credits(
    conversions: DataFrame,
    touches: DataFrame,
    contacts: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute linear attribution across the touches of all users in the buyer's account.

    Wins with a null date and users without an account are excluded.
    """
    user_accounts = materialize(map_users_to_accounts(contacts))

    def rekey_by_account(events: DataFrame, *columns: str) -> DataFrame:
        joined_df = lookup_join(
            events.select("user_id", *columns), user_accounts, ["user_id"]
        )
        return materialize(joined_df.drop("user_id"))

    wins = conversions.filter(is_win(config) & isnotnull("conversion_date"))
    credits = compute_touch_credits(
        rekey_by_account(
            wins, "conversion_date", "conversion_type", "campaign_id", "revenue"
        ),
        rekey_by_account(
            touches.filter(isnotnull("campaign_id")), *TOUCH_ORDER, "campaign_id"
        ),
        config,
        buyer="account",
    )
    return credits.groupBy(col("buyer").alias("account"), "campaign_id").agg(
        *_credit_aggregates(LINEAR)
    )
