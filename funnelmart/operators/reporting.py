"""Dashboard views of the performance fact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null, total
from funnelmart.functions.dates import calendar_day_window, month_start, trailing_sum
from funnelmart.functions.labels import is_win
from funnelmart.functions.metrics import click_dropoff_volume, return_on_spend
from funnelmart.functions.money import as_fraction, money_sum, pence, pence_to_pounds
from funnelmart.operators.groups import add_global_row_number
from funnelmart.operators.performance import CAMPAIGN_DAY_KEY

_QUANTILE_ACCURACY = 10_000


def with_report_position(performance: DataFrame) -> DataFrame:
    """Select the dashboard columns and add a ``position``, by date descending and then campaign."""
    tiebreakers = ["campaign_id", "channel", "source_medium", "analytical_spend"]
    dashboard_df = performance.select(
        "date", *tiebreakers, "total_conversions", "attributed_revenue", "cac", "roas"
    )
    return add_global_row_number(dashboard_df, [desc("date"), *tiebreakers], "position")


def channel_scorecard(performance: DataFrame) -> DataFrame:
    """Compute totals and ratios per month and channel, with subtotals for both and a grand total.

    Ratios are computed from sums, never from daily ratios. CAC and ROAS use paid rows only, and the
    click-through rate uses only rows where both clicks and impressions are non-null.
    """
    output_measures = {
        "spend": pence("analytical_spend"),
        "impressions": col("impressions"),
        "clicks": col("clicks"),
        "sessions": col("sessions"),
        "total_conversions": col("total_conversions"),
        "mql_count": col("mql_count"),
        "closed_won_count": col("closed_won_count"),
        "attributed_revenue": pence("attributed_revenue"),
    }
    is_tracked = all_not_null("clicks", "impressions")
    is_paid = col("is_paid_channel")
    ratio_inputs = {
        "tracked_clicks": when(is_tracked, output_measures["clicks"]),
        "tracked_impressions": when(is_tracked, output_measures["impressions"]),
        "paid_spend": when(is_paid, output_measures["spend"]),
        "paid_wins": when(is_paid, output_measures["closed_won_count"]),
        "paid_revenue": when(is_paid, output_measures["attributed_revenue"]),
    }
    measures = output_measures | ratio_inputs
    monthly_totals = (
        performance.filter(isnotnull("date"))
        .groupBy(month_start("date").alias("month"), "channel")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    )
    sums = [total(name).alias(name) for name in measures]
    level = lit(["month_channel", "month", "channel"])[grouping_id().cast("int")]
    subtotals = monthly_totals.groupingSets(
        [["month", "channel"], ["month"], ["channel"]], "month", "channel"
    ).agg(level.alias("level"), *sums)
    # Unlike an empty grouping set, a global aggregation returns one row even for empty input.
    grand_total = monthly_totals.agg(lit("total").alias("level"), *sums)
    ratios = {
        "click_through_rate": try_divide(
            100.0 * col("tracked_clicks"), "tracked_impressions"
        ),
        "conversion_rate": try_divide(100.0 * col("total_conversions"), "sessions"),
        "cost_per_mql": try_divide(pence_to_pounds("spend"), "mql_count"),
        "cac": try_divide(pence_to_pounds("paid_spend"), "paid_wins"),
        "roas": try_divide("paid_revenue", "paid_spend"),
    }
    return (
        subtotals.unionByName(grand_total, allowMissingColumns=True)
        .withColumns(
            {
                **ratios,
                **{
                    name: pence_to_pounds(name)
                    for name in ("spend", "attributed_revenue")
                },
            }
        )
        .select("level", "month", "channel", *output_measures, *ratios)
    )


def campaign_leaderboard(performance: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` paid campaigns by ROAS for each month and channel."""
    group_key = ["month", "channel"]
    candidates = (
        performance.filter(
            col("is_paid_channel") & all_not_null(*CAMPAIGN_DAY_KEY, "channel")
        )
        .groupBy(month_start("date").alias("month"), "channel", "campaign_id")
        .agg(
            money_sum("analytical_spend").alias("spend"),
            money_sum("attributed_revenue").alias("attributed_revenue"),
            F.sum("closed_won_count").alias("closed_won_count"),
        )
        .filter(col("spend") > 0)
        .withColumn("roas", return_on_spend("attributed_revenue", "spend"))
    )
    # Filtering on the rank lets Spark prune each group before the shuffle. The group's total spend
    # is joined afterwards, because a second window would need all of its rows in one task.
    rank_window = Window.partitionBy(*group_key).orderBy(
        desc("roas"), desc("spend"), "campaign_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    group_spend = candidates.groupBy(*group_key).agg(
        money_sum("spend").alias("league_spend")
    )
    return (
        ranked.filter(col("rank") <= top_n)
        .join(group_spend, group_key)
        .select(
            *group_key,
            col("rank").cast("long"),
            *candidates.drop(*group_key).columns,
            (col("spend") / col("league_spend")).alias("spend_share"),
        )
    )


def compute_trailing_efficiency(
    reports: DataFrame, conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute trailing 7-day average spend and 28-day CAC and ROAS per reported campaign-day.

    Windows span calendar days. Each win counts once, even if its day has zero or multiple reports.
    """
    spend_df = reports.select(
        *CAMPAIGN_DAY_KEY, pence(zeroifnull("spend")).alias("spend")
    )
    wins_df = conversions.filter(is_win(config)).select(
        "campaign_id",
        col("conversion_date").alias("date"),
        lit(1).alias("wins"),
        pence("revenue").alias("revenue"),
    )
    daily_totals = (
        spend_df.unionByName(wins_df, allowMissingColumns=True)
        .filter(all_not_null(*CAMPAIGN_DAY_KEY))
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("spend", "wins", "revenue")))
    )
    day_window = calendar_day_window("campaign_id")
    return (
        daily_totals.select(
            "date",
            "campaign_id",
            isnotnull("spend").alias("is_reported"),
            (pence_to_pounds(trailing_sum("spend", 7, day_window)) / 7).alias(
                "avg_spend_7d"
            ),
            pence_to_pounds(trailing_sum("spend", 28, day_window)).alias("spend_28d"),
            trailing_sum("wins", 28, day_window).alias("wins_28d"),
            pence_to_pounds(trailing_sum("revenue", 28, day_window)).alias(
                "revenue_28d"
            ),
        )
        .filter("is_reported")
        .drop("is_reported")
        .withColumn("cac_28d", try_divide("spend_28d", "wins_28d"))
        .withColumn("roas_28d", try_divide("revenue_28d", "spend_28d"))
    )


def detect_click_dropoffs(
    reports: DataFrame,
    baseline_days: int = 28,
    min_clicks: int = 20,
    min_baseline_clicks: int = 100,
    margin: float = 0.25,
) -> DataFrame:
    """Find campaign-days whose drop-off rate exceeds the trailing baseline by more than ``margin``.

    The drop-off rate is the share of clicks without a session. Reports with null clicks or sessions
    are ignored, so a reporting gap raises no alert.
    """
    daily_clicks = (
        reports.filter(all_not_null(*CAMPAIGN_DAY_KEY, "clicks", "sessions"))
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum(click_dropoff_volume("clicks", "sessions")).alias("dropoff_volume"),
        )
    )
    day_window = calendar_day_window("campaign_id")
    baselines = {
        f"baseline_{name}": trailing_sum(name, baseline_days + 1, day_window)
        - col(name)
        for name in ("clicks", "dropoff_volume")
    }
    # Compare the rates by cross-multiplying integers, so floating-point error cannot break a tie.
    clicks, dropoffs, baseline_clicks, baseline_dropoffs = (
        col(name).cast("decimal(19, 0)")
        for name in ("clicks", "dropoff_volume", *baselines)
    )
    threshold = as_fraction(margin)
    excess = dropoffs * baseline_clicks - baseline_dropoffs * clicks
    return (
        daily_clicks.withColumns(baselines)
        .filter(
            (col("clicks") >= min_clicks)
            & (col("baseline_clicks") >= min_baseline_clicks)
        )
        .filter(
            excess * threshold.denominator
            > clicks * baseline_clicks * threshold.numerator
        )
        .select(
            "date",
            "campaign_id",
            "clicks",
            "dropoff_volume",
            try_divide("dropoff_volume", "clicks").alias("dropoff_rate"),
            "baseline_clicks",
            try_divide("baseline_dropoff_volume", "baseline_clicks").alias(
                "baseline_rate"
            ),
        )
    )


def estimate_cac_quantiles(
    performance: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of daily CAC per channel and quarter."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quarterly_stats = (
        performance.filter(all_not_null("date", "cac"))
        .groupBy("channel", trunc("date", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("campaign_days"),
            count_if(col("cac") >= config.cac_outlier_limit).alias("outlier_days"),
            percentile_approx("cac", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    return quarterly_stats.select(
        "*", posexplode("quantiles").alias("place", "approx_cac")
    ).select(
        "channel",
        "quarter_start",
        lit(list(percentiles))[col("place")].cast("long").alias("percentile"),
        "campaign_days",
        "outlier_days",
        "approx_cac",
    )
