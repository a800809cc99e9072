"""Marketing-mix features: daily channel totals with adstock (carry-over) and saturation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, when

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import sum_columns, all_not_null, case_when, total
from funnelmart.functions.dates import DAYS_PER_WEEK
from funnelmart.functions.labels import matches_mix_channel, paid_channel_flag
from funnelmart.functions.money import (
    money_sum,
    pence,
    pence_to_pounds,
    round_half_away_from_zero,
)
from funnelmart.functions.response import adstock, hill
from funnelmart.operators.calendars import fill_gaps
from funnelmart.operators.groups import exact_median
from funnelmart.operators.joins import lookup_join, materialize_for_size_estimate
from funnelmart.session import materialize

SERIES_KEY = ["campaign_id", "channel"]


def build_channel_aggregates(
    spend: Column, impressions: Column, config: MarketingConfig = DEFAULT_CONFIG
) -> list[Column]:
    """Build ``spend_<suffix>`` and ``impressions_<suffix>`` aggregates for each mix channel.

    Rows from other channels count as 0, so a total is null only when every row in the group
    belongs to that channel and has a null value.
    """

    def sum_by_channel(value: Column) -> dict[str, Column]:
        return {
            channel.suffix: F.sum(
                when(matches_mix_channel(channel), value).otherwise(0)
            )
            for channel in config.mix_channels
        }

    return [
        *(
            pence_to_pounds(amount).alias(f"spend_{name}")
            for name, amount in sum_by_channel(pence(spend)).items()
        ),
        *(
            count.alias(f"impressions_{name}")
            for name, count in sum_by_channel(impressions).items()
        ),
    ]


def pivot_by_channel(
    performance: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot the performance fact table to one row per date with channel totals and revenue."""
    return performance.groupBy("date").agg(
        *build_channel_aggregates(col("spend"), col("impressions"), config),
        money_sum("attributed_revenue").alias("total_revenue"),
    )


def with_adstock(
    daily_spend: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    series_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``adstock_spend_<suffix>``, rounded to the penny, for each adstocked channel.

    ``daily_spend`` has one row per date and ``series_keys``, so window partitions are bounded by
    the date range. Lags are row-based and skip missing dates.
    """
    date_window = Window.partitionBy(*series_keys).orderBy("date")

    def apply_adstock(column: str, decay: float) -> Column:
        return pence_to_pounds(
            round_half_away_from_zero(
                adstock(pence(column), decay, config.adstock_lags, date_window)
            )
        )

    return daily_spend.withColumns(
        {
            f"adstock_spend_{channel.suffix}": apply_adstock(
                f"spend_{channel.suffix}", channel.decay
            )
            for channel in config.adstocked_channels
        }
    )


def mmm_features(
    performance: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the daily feature table for marketing-mix models (MMM)."""
    return with_adstock(pivot_by_channel(performance, config), config)


def free_channel_adstock(
    reports: DataFrame, config: MarketingConfig = DEFAULT_CONFIG, decay: float = 0.5
) -> DataFrame:
    """Compute daily sessions and their adstock for zero-cost channels, as a proxy for spend."""
    labels_by_column = {
        f"sessions_{channel.suffix}": channel.label
        for channel in config.mix_channels
        if channel.label in config.zero_cost_channels
    }
    session_aggs = (
        total(when(col("channel") == label, col("sessions"))).alias(name)
        for name, label in labels_by_column.items()
    )
    daily_sessions = (
        reports.filter(isnotnull("date")).groupBy("date").agg(*session_aggs)
    )
    date_window = Window.orderBy("date")
    return daily_sessions.withColumns(
        {
            f"adstock_{name}": adstock(name, decay, config.adstock_lags, date_window)
            for name in labels_by_column
        }
    )


def with_weekly_adstock(
    daily_spend: DataFrame,
    series_keys: Sequence[str],
    weeks_by_column: Mapping[str, int],
    suffixes: Sequence[str] = ("",),
) -> DataFrame:
    """Add a ``spend`` adstock column per entry of ``weeks_by_column``, spanning that many weeks.

    ``daily_spend`` must have a row for every calendar day of each series, with the series'
    ``decay``. Values are summed within weeks and then across weeks, so eight weeks need 13 lags
    instead of 55. Multiple spend columns, distinguished by ``suffixes``, share the same windows.
    """
    date_window = Window.partitionBy(*series_keys).orderBy("date")

    def sum_decayed_lags(column: str, suffix: str, lags: range) -> Column:
        return sum_columns(
            F.pow(f"decay{suffix}", lag)
            * F.lag(column + suffix, lag, 0).over(date_window)
            for lag in lags
        )

    daily_lags = range(DAYS_PER_WEEK)
    weekly_sums = {
        f"_week{suffix}": sum_decayed_lags("spend", suffix, daily_lags)
        for suffix in suffixes
    }
    adstock_columns = {
        name
        + suffix: sum_decayed_lags(
            "_week", suffix, range(0, num_weeks * DAYS_PER_WEEK, DAYS_PER_WEEK)
        )
        for name, num_weeks in weeks_by_column.items()
        for suffix in suffixes
    }
    return (
        daily_spend.withColumns(weekly_sums)
        .withColumns(adstock_columns)
        .drop(*weekly_sums)
    )


def aggregate_series_spend(reports: DataFrame) -> DataFrame:
    """Sum spend per campaign, channel and date, excluding reports where any of these is null."""
    return (
        reports.filter(all_not_null(*SERIES_KEY, "date"))
        .groupBy(*SERIES_KEY, "date")
        .agg(money_sum("spend").alias("spend"))
    )


def get_adstock_channel_spend(
    reports: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``aggregate_series_spend`` for the adstocked channels only."""
    labels = [channel.label for channel in config.adstocked_channels]
    return aggregate_series_spend(reports.filter(col("channel").isin(*labels)))


def compute_long_window_adstock(
    reports: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    weeks: Sequence[int] = (4, 8),
) -> DataFrame:
    """Compute each campaign's adstock over whole weeks, including the tail after spend stops."""
    tail_end = col("date") + (max(weeks) * DAYS_PER_WEEK - 1)
    daily_spend = fill_gaps(
        get_adstock_channel_spend(reports, config), SERIES_KEY, "date", through=tail_end
    )
    decay = case_when(
        (matches_mix_channel(channel), channel.decay)
        for channel in config.adstocked_channels
    )
    weeks_by_column = {
        f"adstock_{num_weeks * DAYS_PER_WEEK}d": num_weeks for num_weeks in weeks
    }
    return with_weekly_adstock(
        daily_spend.withColumn("decay", decay), SERIES_KEY, weeks_by_column
    ).drop("decay")


def compute_hill_saturation(
    reports: DataFrame, config: MarketingConfig = DEFAULT_CONFIG, shape: float = 2
) -> DataFrame:
    """Apply a Hill saturation curve to the spend of each paid campaign-day.

    The half-saturation point is the channel's median positive spend per campaign-day.
    """
    daily_spend = materialize(
        aggregate_series_spend(reports.filter(paid_channel_flag(config))).withColumn(
            "spend", greatest("spend", lit(0.0))
        )
    )
    positive_spend = daily_spend.filter(col("spend") > 0).select(
        "channel", pence("spend").alias("pence")
    )
    medians = exact_median(positive_spend, ["channel"], "pence").select(
        "channel", pence_to_pounds("median").alias("half_saturation")
    )
    return lookup_join(
        daily_spend, materialize_for_size_estimate(medians), ["channel"], "left"
    ).select(
        "date",
        *SERIES_KEY,
        "spend",
        "half_saturation",
        hill("spend", "half_saturation", shape).alias("saturation"),
    )
