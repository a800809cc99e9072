"""Sales opportunities and their resulting contracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import total
from funnelmart.functions.dates import MONTHS_PER_YEAR, month_from_number, month_number
from funnelmart.functions.labels import is_win
from funnelmart.functions.metrics import sales_cycle_days
from funnelmart.functions.money import money_sum, pence, pence_to_pounds
from funnelmart.operators.calendars import fill_gaps
from funnelmart.operators.campaigns import attach_channel_to_events
from funnelmart.operators.groups import first_per_group, last_per_group
from funnelmart.operators.joins import lookup_join


def opportunity_velocity(
    opportunities: DataFrame,
    campaigns: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute win rate, deal size and sales cycle length per channel and deal tier.

    ``velocity_per_day`` is the expected daily revenue from open deals, assuming they perform like
    the closed ones.
    """
    is_won = col("stage").eqNullSafe(config.closed_stages.won)
    is_lost = col("stage").eqNullSafe(config.closed_stages.lost)
    is_open = ~is_won & ~is_lost
    deal_size = col("deal_size")
    expected_revenue = col("still_open") * col("win_rate") * col("avg_won_deal_size")
    return (
        attach_channel_to_events(opportunities, campaigns, "left")
        .groupBy("channel", "deal_size_tier")
        .agg(
            count("*").alias("opportunities"),
            count_if(is_won).alias("won"),
            count_if(is_lost).alias("lost"),
            count_if(is_open).alias("still_open"),
            money_sum(when(is_open, deal_size)).alias("open_value"),
            try_divide(count_if(is_won), count_if(~is_open)).alias("win_rate"),
            pence_to_pounds(avg(when(is_won, pence(deal_size)))).alias(
                "avg_won_deal_size"
            ),
            avg(when(is_won, sales_cycle_days())).alias("avg_cycle_days"),
            avg("icp_score").alias("avg_icp_score"),
        )
        .withColumn("velocity_per_day", try_divide(expected_revenue, "avg_cycle_days"))
    )


def match_deals(
    opportunities: DataFrame,
    conversions: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reconcile won opportunities with won conversions, labelling each row with a ``status``.

    Returns every won opportunity, plus every won conversion that none of them references.
    Conversions are deduplicated, keeping the revenue from the latest load. If several opportunities
    reference one conversion, the lowest id is the match and the others are marked as duplicates.
    """
    join_key = "conversion_id"
    deals = opportunities.filter(col("stage") == config.closed_stages.won)
    deals = deals.select("opportunity_id", join_key, "deal_size")
    wins = last_per_group(
        conversions.filter(is_win(config) & isnotnull(join_key)),
        [join_key],
        ["loaded_at", "revenue"],
    )
    first_deals = (
        deals.filter(isnotnull(join_key))
        .groupBy(join_key)
        .agg(F.min("opportunity_id").alias("first"))
    )
    conversion_lookup = first_deals.join(
        wins.withColumn("is_won", lit(True)), join_key, "full"
    )
    status = (
        when(isnull("opportunity_id"), "marketing_only")
        .when(isnull(join_key), "unlinked")
        .when(col("opportunity_id") > col("first"), "duplicate")
        .when(isnull("is_won"), "sales_only")
        .otherwise("matched")
    )
    difference = when(
        status == "matched", pence_to_pounds(pence("revenue") - pence("deal_size"))
    )
    return (
        lookup_join(deals, conversion_lookup, [join_key], "left")
        .unionByName(
            conversion_lookup.filter(isnull("first")), allowMissingColumns=True
        )
        .withColumns({"status": status, "difference": difference})
        .select(
            "opportunity_id", join_key, "status", "deal_size", "revenue", "difference"
        )
    )


def build_won_contracts(
    conversions: DataFrame,
    opportunities: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build one contract per won conversion, with a ``start`` date and a ``term`` in months.

    Contract terms come from the conversion's earliest opportunity. Missing terms default to one
    year, starting on the conversion date.
    """
    contract_terms = first_per_group(
        opportunities.filter(isnotnull("conversion_id")),
        ["conversion_id"],
        ["opportunity_id", "contract_start_date", "contract_months"],
    )
    wins = conversions.filter(is_win(config)).drop("user_id", "conversion_type")
    contract_months = col("contract_months")
    return (
        lookup_join(wins, contract_terms, ["conversion_id"], "left")
        .select(
            "campaign_id",
            coalesce("contract_start_date", "conversion_date").alias("start"),
            when(contract_months > 0, contract_months)
            .otherwise(MONTHS_PER_YEAR)
            .alias("term"),
            zeroifnull("revenue").alias("annual_value"),
        )
        .filter(isnotnull("start"))
    )


def recognize_revenue(contracts: DataFrame) -> DataFrame:
    """Compute monthly recognized revenue per campaign from the output of ``build_won_contracts``.

    Each contract emits one delta at its start and one at its end, and running sums cover the months
    in between. This avoids exploding each contract into one row per month of its term.
    """
    start_month = month_number("start")
    change = col("change")
    is_start = change == 1
    monthly_deltas = (
        contracts.withColumn("change", explode(lit([1, -1])))
        .withColumn(
            "month", when(is_start, start_month).otherwise(start_month + col("term"))
        )
        .groupBy("campaign_id", "month")
        .agg(
            count_if(is_start).alias("contracts_started"),
            money_sum(when(is_start, col("annual_value"))).alias("booked_revenue"),
            total(change).alias("net_contracts"),
            total(change * pence("annual_value")).alias("net_pence"),
        )
    )
    running_window = Window.partitionBy("campaign_id").orderBy("month")
    return (
        fill_gaps(monthly_deltas, ["campaign_id"], "month")
        .select(
            month_from_number("month").alias("month"),
            "campaign_id",
            "contracts_started",
            "booked_revenue",
            F.sum("net_contracts").over(running_window).alias("running_contracts"),
            (
                pence_to_pounds(F.sum("net_pence").over(running_window))
                / MONTHS_PER_YEAR
            ).alias("recognized_revenue"),
        )
        .filter(col("running_contracts") > 0)
    )
