"""Budget pacing: compare each campaign's actual spend with its planned spend."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    dayofweek,
    element_at,
    greatest,
    isnotnull,
    last_day,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions import metrics
from funnelmart.functions.columns import all_not_null, total
from funnelmart.functions.dates import month_start
from funnelmart.functions.labels import PAID, channel_spend_type
from funnelmart.functions.money import money_sum, pence, pence_to_pounds
from funnelmart.operators.budgets import (
    BUDGET_COLUMN,
    CAMPAIGN_MONTH_KEY,
    attach_budget,
)
from funnelmart.operators.calendars import build_calendar_grid, sum_by_period
from funnelmart.operators.joins import lookup_join, materialize_for_size_estimate
from funnelmart.operators.performance import CAMPAIGN_DAY_KEY
from funnelmart.operators.skew import repartition_unless_skewed

PACING_KEY = ["date", "campaign_id", "channel"]
_WEEKDAYS = range(1, 8)


def aggregate_daily_spend(reports: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate spend and any extra ``measures`` per day, campaign and channel.

    Duplicate reports are summed. Unless there is a hot key, rows are partitioned by campaign-month
    so that downstream windows need no second shuffle.
    """
    return (
        repartition_unless_skewed(
            reports.withColumn("budget_month", month_start("date")), CAMPAIGN_MONTH_KEY
        )
        .groupBy(*PACING_KEY, "budget_month")
        .agg(
            money_sum("spend").alias("daily_actual_spend"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(*PACING_KEY, "daily_actual_spend", "budget_month", *measures)
    )


def with_month_to_date_spend(daily_spend: DataFrame) -> DataFrame:
    """Add each campaign's cumulative spend, which resets every month."""
    mtd_window = Window.partitionBy(*CAMPAIGN_MONTH_KEY).orderBy("date", "channel")
    return daily_spend.withColumn(
        "cumulative_mtd_spend", money_sum("daily_actual_spend", over=mtd_window)
    )


def compute_pacing(
    daily_spend: DataFrame,
    budgets: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Compare the output of ``aggregate_daily_spend`` with a linear monthly budget target.

    ``passthrough_columns`` are appended to the output columns.
    """
    spend_col = "cumulative_mtd_spend"
    target_col = "target_linear_mtd_spend"
    status = metrics.pacing_status(spend_col, target_col, "channel_spend_type", config)
    return (
        attach_budget(with_month_to_date_spend(daily_spend), budgets)
        .withColumn("channel_spend_type", channel_spend_type(config))
        .withColumn(target_col, metrics.linear_pacing_target(BUDGET_COLUMN, "date"))
        .select(
            "date",
            "budget_month",
            "campaign_id",
            "channel",
            "channel_spend_type",
            "daily_actual_spend",
            spend_col,
            target_col,
            BUDGET_COLUMN,
            metrics.budget_burn_pct(spend_col, BUDGET_COLUMN).alias(
                "monthly_budget_burn_pct"
            ),
            metrics.budget_variance(spend_col, target_col).alias(
                "budget_variance_amount"
            ),
            status.alias("pacing_status_alert"),
            *passthrough_columns,
        )
    )


def budget_pacing(
    reports: DataFrame, budgets: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute month-to-date spend, its linear target and an alert per day, campaign and channel."""
    return compute_pacing(aggregate_daily_spend(reports), budgets, config)


def get_current_alerts(
    reports: DataFrame, budgets: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each campaign-month's alert as of its latest report. ``reports`` may be a stream."""
    latest_report = F.max(struct("date", "channel"))
    spend_col = "cumulative_mtd_spend"
    target_col = "target_linear_mtd_spend"
    monthly_spend = (
        reports.filter(all_not_null(*CAMPAIGN_DAY_KEY))
        .groupBy("campaign_id", month_start("date").alias("budget_month"))
        .agg(
            latest_report["date"].alias("as_of_date"),
            latest_report["channel"].alias("channel"),
            money_sum("spend").alias(spend_col),
        )
    )
    status = metrics.pacing_status(
        spend_col, target_col, channel_spend_type(config), config
    )
    return (
        attach_budget(monthly_spend, budgets)
        .withColumn(
            target_col, metrics.linear_pacing_target(BUDGET_COLUMN, "as_of_date")
        )
        .withColumn("pacing_status_alert", status)
        .drop(BUDGET_COLUMN)
    )


def find_alert_episodes(
    reports: DataFrame, budgets: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find runs of consecutive days within a month on which a campaign had the same alert.

    If a campaign reports several channels on one day, the channel that sorts last is used.
    """
    daily_spend = (
        reports.filter(all_not_null(*CAMPAIGN_DAY_KEY))
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(
            F.max("channel").alias("channel"),
            money_sum("spend").alias("daily_actual_spend"),
        )
        .withColumn("budget_month", month_start("date"))
    )
    status = col("pacing_status_alert")
    variance = col("budget_variance_amount")
    alert_window = Window.partitionBy(*CAMPAIGN_MONTH_KEY, status).orderBy("date")
    # Gaps and islands: date minus row number is constant across consecutive days.
    episode_id = unix_date("date") - row_number().over(alert_window)
    return (
        compute_pacing(daily_spend, budgets, config)
        .filter(status.isin(metrics.OVERPACING, metrics.UNDERPACING))
        .withColumn("episode", episode_id)
        .groupBy(*CAMPAIGN_MONTH_KEY, status, "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            F.max(F.abs(variance)).alias("peak_variance"),
            max_by(variance, "date").alias("closing_variance"),
        )
        .select(
            "campaign_id",
            "start_date",
            "end_date",
            "days",
            status,
            "peak_variance",
            "closing_variance",
        )
    )


def _build_weekday_profiles(reports: DataFrame) -> DataFrame:
    """Compute the month-to-date and full-month weights per channel and date.

    A day's weight is the channel's total spend on that weekday in prior months. Without such
    history, all days are weighted equally.
    """
    weekday = dayofweek("date")
    weekday_spend = reports.groupBy("channel", month_start("date").alias("month")).agg(
        *(
            total(when(weekday == day, pence("spend"))).alias(f"day_{day}")
            for day in _WEEKDAYS
        )
    )
    history_window = (
        Window.partitionBy("channel")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_spend = (
        greatest(F.sum(f"day_{day}").over(history_window), lit(0)) for day in _WEEKDAYS
    )
    weights = weekday_spend.select(
        "channel", "month", array(*prior_spend).alias("weights")
    )
    weight = when(array_max("weights") > 0, element_at("weights", weekday)).otherwise(1)
    month_window = Window.partitionBy("channel", "month")
    return build_calendar_grid(weights, col("month"), last_day("month")).select(
        "channel",
        "date",
        F.sum(weight).over(month_window.orderBy("date")).alias("weight_so_far"),
        F.sum(weight).over(month_window).alias("month_weight"),
    )


def _prorate(amount: str, numerator: str, denominator: str) -> Column:
    """Return ``amount * numerator / denominator``, rounded to the nearest penny.

    Uses decimal arithmetic because the product can overflow a long.
    """
    numerator, denominator = (
        col(name).cast("decimal(19, 0)") for name in (numerator, denominator)
    )
    rounded = call_function(
        "div", 2 * F.abs(pence(amount)) * numerator + denominator, 2 * denominator
    )
    return pence_to_pounds(when(col(amount) < 0, -rounded).otherwise(rounded))


def compute_weekday_weighted_pacing(
    reports: DataFrame, budgets: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute pacing for always-on paid channels against a target weighted by day of week."""
    paid_reports = reports.filter(
        all_not_null(*PACING_KEY) & (channel_spend_type(config) == PAID)
    )
    profiles = materialize_for_size_estimate(_build_weekday_profiles(paid_reports))
    daily_spend = lookup_join(
        aggregate_daily_spend(paid_reports), profiles, ["channel", "date"]
    )
    mtd_window = Window.partitionBy(*CAMPAIGN_MONTH_KEY).orderBy("date")
    pacing = attach_budget(daily_spend, budgets).select(
        *PACING_KEY,
        (col("weight_so_far") / col("month_weight")).alias("expected_share"),
        _prorate(BUDGET_COLUMN, "weight_so_far", "month_weight").alias(
            "weighted_target"
        ),
        money_sum("daily_actual_spend", over=mtd_window).alias("cumulative_mtd_spend"),
    )
    status = metrics.pacing_band_status(
        "cumulative_mtd_spend", "weighted_target", config.paid_band, metrics.ON_PACE
    )
    return pacing.withColumn("pacing_status_alert", status)


def compute_milestone_pacing(
    milestones: DataFrame, reports: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute pacing for event campaigns against planned payments instead of a daily target.

    Spend is assigned to the latest payment due on or before its date. Spend before the first due
    date is assigned to the first payment.
    """
    payments = (
        milestones.filter(isnotnull("due_date"))
        .groupBy("campaign_id", "due_date")
        .agg(
            count("*").alias("milestones"),
            money_sum("planned_amount").alias("planned_amount"),
        )
    )
    daily_spend = (
        reports.filter(all_not_null(*CAMPAIGN_DAY_KEY))
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(F.sum(pence("spend")).alias("actual_spend"))
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("due_date")
    status = metrics.pacing_band_status(
        "cumulative_actual",
        "cumulative_planned",
        config.bursty_band,
        metrics.ON_PACE_BURSTY,
    )
    return (
        sum_by_period(
            payments, daily_spend, "campaign_id", "due_date", open_ended_first=True
        )
        .withColumn("actual_spend", pence_to_pounds("actual_spend"))
        .withColumn(
            "cumulative_planned", money_sum("planned_amount", over=cumulative_window)
        )
        .withColumn(
            "cumulative_actual", money_sum("actual_spend", over=cumulative_window)
        )
        .withColumn("pacing_status_alert", status)
    )
