"""Incremental refresh: compute the rows of a stored mart that a new batch changes.

A batch may contain rows for any date. Only the affected campaigns, months or users are
recomputed, from stored rows and without rereading earlier raw data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, explode, isnull, lit, when

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import total
from funnelmart.functions.dates import month_start
from funnelmart.functions.money import money_sum
from funnelmart.operators import cohorts
from funnelmart.operators.budgets import BUDGET_COLUMN, CAMPAIGN_MONTH_KEY
from funnelmart.operators.campaigns import attach_channel
from funnelmart.operators.joins import lookup_join, semi_join
from funnelmart.operators.pacing import (
    PACING_KEY,
    aggregate_daily_spend,
    compute_pacing,
)
from funnelmart.operators.performance import (
    CAMPAIGN_DAY_KEY,
    ROLLING_ROWS,
    build_performance_from_funnel,
)
from funnelmart.session import write_scratch
from funnelmart.sources.raw import SPEND_REPORTS

REPORT_MONTH = ["campaign_id", "month"]

# Maps internal cell column names to the key and additive columns of the stored cohort matrix.
_CELL_COLUMNS = {
    "cohort_month": "acquisition_cohort_month",
    "campaign_id": "acquisition_campaign_id",
    "age": "cohort_age_month",
    "active_users": "active_users_in_period",
    "revenue": "gross_period_revenue",
    "won_revenue": "period_closed_won_revenue",
    "wins": "period_closed_won_count",
}


def count_monthly_reports(
    reports: DataFrame, count_column: str = "reports"
) -> DataFrame:
    """Count rows per campaign and month of ``date``."""
    grouped = reports.groupBy("campaign_id", month_start("date").alias("month"))
    return grouped.agg(count("*").alias(count_column))


def get_refresh_scope(
    report_counts: DataFrame, reports: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return the campaign-months a batch ``may_change``, plus their rolling-average lookback.

    ``report_counts`` is the output of ``count_monthly_reports``, including the batch. The rolling
    window spans a fixed number of rows, so it can cross any number of months without reports.
    """
    dated_conversions = conversions.withColumnRenamed("conversion_date", "date")
    asc_window = Window.partitionBy("campaign_id").orderBy("month")
    desc_window = Window.partitionBy("campaign_id").orderBy(desc("month"))
    first_row = col("last") - col("reports") + 1
    last_row = col("last")
    has_new_in_window = (
        first_row - F.max(when(col("new") > 0, last_row)).over(asc_window)
        < ROLLING_ROWS
    )
    may_change = has_new_in_window.eqNullSafe(True) | (col("converted") > 0)
    next_changed_row = F.min(when(col("may_change"), first_row)).over(desc_window)
    return (
        report_counts.unionByName(
            count_monthly_reports(reports, "new"), allowMissingColumns=True
        )
        .unionByName(
            count_monthly_reports(dated_conversions, "converted"),
            allowMissingColumns=True,
        )
        .groupBy(*REPORT_MONTH)
        .agg(*(total(name).alias(name) for name in ("reports", "new", "converted")))
        .filter(col("reports") > 0)
        .withColumn("last", F.sum("reports").over(asc_window))
        .withColumn("may_change", may_change)
        .withColumn("is_needed", next_changed_row - last_row < ROLLING_ROWS)
        .filter("is_needed")
        .select(*REPORT_MONTH, "may_change")
    )


def compute_performance_changes(
    stored: DataFrame,
    funnel: DataFrame,
    scope: DataFrame,
    reports: DataFrame,
    conversions: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return all rows of the campaign-days changed by new ``reports`` and ``conversions``.

    ``scope`` is the batch's ``get_refresh_scope``, which ``stored`` and the up-to-date daily
    ``funnel`` must cover. Each row includes an ``is_new_row`` flag and a ``new_conversions`` count.
    """
    rolling_avg = col(f"rolling_{ROLLING_ROWS}day_avg_spend")
    day_key = ["conversion_date", "campaign_id"]
    all_reports = (
        stored.withColumn("is_new_row", lit(False))
        .select(*SPEND_REPORTS.columns, "is_new_row", rolling_avg.alias("was"))
        .unionByName(
            reports.withColumn("is_new_row", lit(True)), allowMissingColumns=True
        )
        .withColumn("month", month_start("date"))
    )
    conversion_counts = conversions.groupBy(*day_key).agg(
        count("*").alias("new_conversions")
    )
    in_scope = lookup_join(all_reports, scope, REPORT_MONTH, null_safe=True)
    fact = build_performance_from_funnel(
        in_scope, funnel.join(conversion_counts, day_key, "left"), config
    )
    fact = write_scratch(fact.filter("may_change").drop("month", "may_change"))
    is_changed = (
        col("is_new_row") | (col("new_conversions") > 0) | (rolling_avg != col("was"))
    )
    return semi_join(fact, fact.filter(is_changed), CAMPAIGN_DAY_KEY).drop("was")


def get_previous_pacing_columns() -> dict[str, Column]:
    """Return columns that capture a pacing row's budget and alert status before a refresh."""
    return {
        "previous_budget": col(BUDGET_COLUMN),
        "previous_status": col("pacing_status_alert"),
    }


def compute_pacing_changes(
    stored: DataFrame,
    reports: DataFrame,
    budgets: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the pacing rows of each campaign-month with new ``reports`` or a changed budget."""
    previous_columns = get_previous_pacing_columns()
    spend = (
        stored.withColumns(previous_columns)
        .select(
            *PACING_KEY, col("daily_actual_spend").alias("spend"), *previous_columns
        )
        .unionByName(reports.select(*PACING_KEY, "spend"), allowMissingColumns=True)
    )
    is_new = bool_or(isnull("previous_status"))
    daily_spend = aggregate_daily_spend(
        spend, is_new=is_new, **{name: F.max(name) for name in previous_columns}
    )
    is_changed = col("is_new") | (col(BUDGET_COLUMN) != col("previous_budget"))
    return (
        compute_pacing(daily_spend, budgets, config, [*previous_columns, "is_new"])
        .withColumn(
            "is_new", bool_or(is_changed).over(Window.partitionBy(*CAMPAIGN_MONTH_KEY))
        )
        .filter("is_new")
        .drop("is_new")
    )


def compute_cohort_deltas(stored_months: DataFrame, new_months: DataFrame) -> DataFrame:
    """Return signed cells that retract affected users' old contributions and add their new ones.

    Both inputs come from ``aggregate_user_months``: ``stored_months`` for earlier conversions and
    ``new_months`` for the batch.
    """
    affected = semi_join(stored_months, new_months, ["user_id"]).withColumn(
        "sign", explode(lit([1, -1]))
    )
    combined = affected.unionByName(new_months.withColumn("sign", lit(1))).repartition(
        "user_id"
    )
    cells = cohorts.aggregate_cohort_cells(
        cohorts.merge_user_months(combined, ["sign"]), ["sign"]
    )
    measures = ("active_users", "revenue", "won_revenue", "wins")
    deltas = cells.withColumns({name: col("sign") * col(name) for name in measures})
    return deltas.select(*_CELL_COLUMNS)


def compute_cohort_changes(
    stored: DataFrame, deltas: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Recompute the cells of every cohort that has ``deltas`` or whose campaign changed channel.

    ``deltas`` is the output of ``compute_cohort_deltas``. Each cell includes its
    ``previous_active_users``. The caller should delete cells left with no active users.
    """
    stored = stored.select(
        *(col(stored_name).alias(name) for name, stored_name in _CELL_COLUMNS.items()),
        col("active_users_in_period").alias("previous_active_users"),
        "acquisition_channel",
    )
    relabelled = attach_channel(stored, campaigns).filter(
        ~col("channel").eqNullSafe(col("acquisition_channel"))
    )
    affected_cohorts = deltas.select(*cohorts.COHORT_KEY).union(
        relabelled.select(*cohorts.COHORT_KEY)
    )
    cells = (
        semi_join(stored, affected_cohorts, cohorts.COHORT_KEY)
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*cohorts.COHORT_KEY, "age")
        .agg(
            F.sum("active_users").alias("active_users"),
            money_sum("revenue").alias("revenue"),
            money_sum("won_revenue").alias("won_revenue"),
            F.sum("wins").alias("wins"),
            F.max("previous_active_users").alias("previous_active_users"),
        )
    )
    return cohorts.with_lifetime_value(cells, campaigns, "previous_active_users")
