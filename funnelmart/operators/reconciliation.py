"""Reconcile totals in the marts with those in the source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    when,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import total
from funnelmart.functions.dates import month_start
from funnelmart.functions.labels import is_win, paid_channel_flag
from funnelmart.functions.money import money_sum, pence, pence_to_pounds
from funnelmart.operators.performance import CAMPAIGN_DAY_KEY


def reconcile_revenue(
    conversions: DataFrame, reports: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile monthly won revenue in the source with attributed revenue in the performance fact.

    The fact counts a win once per report for its campaign-day, so wins can be dropped or duplicated.
    """
    daily_wins = (
        conversions.filter(is_win(config))
        .groupBy("campaign_id", col("conversion_date").alias("date"))
        .agg(count("*").alias("wins"), F.sum(pence("revenue")).alias("pence"))
    )
    report_count = zeroifnull("count")
    revenue = col("pence")
    is_dropped = report_count == 0
    return (
        daily_wins.join(
            reports.groupBy(*CAMPAIGN_DAY_KEY).count(), CAMPAIGN_DAY_KEY, "left"
        )
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.sum("wins").alias("source_wins"),
            pence_to_pounds(total(revenue)).alias("source_revenue"),
            total(when(is_dropped, col("wins"))).alias("dropped_wins"),
            pence_to_pounds(total(when(is_dropped, revenue))).alias("dropped_revenue"),
            pence_to_pounds(
                total(when(~is_dropped, revenue * (report_count - 1)))
            ).alias("repeated_revenue"),
            pence_to_pounds(total(revenue * report_count)).alias("attributed_revenue"),
        )
    )


def reconcile_spend(
    reports: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare reported and analytical spend per month and channel, with null and late row counts.

    A report is late if it is loaded more than one calendar day after its date.
    """
    spend = col("spend")
    is_paid = paid_channel_flag(config)
    is_late = datediff(col("loaded_at").cast("date"), "date") > 1
    return reports.groupBy(month_start("date").alias("month"), "channel").agg(
        count("*").alias("report_rows"),
        pence_to_pounds(F.sum(pence(spend))).alias("platform_reported_spend"),
        money_sum(spend).alias("analytical_spend"),
        money_sum(when(spend < 0, spend)).alias("credits"),
        count_if(spend.isNull() & ~is_paid).alias("zero_cost_rows"),
        count_if(spend.isNull() & is_paid).alias("missing_spend_rows"),
        count_if(isnull("impressions")).alias("untracked_impression_rows"),
        count_if(isnull("clicks")).alias("missing_click_rows"),
        count_if(isnull("sessions")).alias("missing_session_rows"),
        count_if(is_late).alias("late_rows"),
        money_sum(when(is_late, spend)).alias("late_spend"),
    )
