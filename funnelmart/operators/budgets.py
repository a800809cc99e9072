"""Monthly budgets: validated lookup, dense campaign-month grid and month-end close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_list,
    count,
    dayofmonth,
    format_string,
    map_from_entries,
    quarter,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from funnelmart.functions.columns import all_not_null
from funnelmart.functions.dates import (
    days_in_month,
    count_distinct_days_in_month,
    month_start,
)
from funnelmart.functions.money import money_sum, pence, pence_to_pounds
from funnelmart.operators.calendars import build_calendar_grid
from funnelmart.operators.performance import CAMPAIGN_DAY_KEY

CAMPAIGN_MONTH_KEY = ["campaign_id", "budget_month"]
BUDGET_COLUMN = "monthly_allocated_budget"


def validate_monthly_budgets(budgets: DataFrame) -> DataFrame:
    """Return one budget per campaign and month.

    Duplicate keys fail the job because they would double-count spend in a join.
    """
    error_message = format_string(
        "Campaign %s has more than one budget for %s",
        "campaign_id",
        col("budget_month").cast("string"),
    )
    return (
        budgets.groupBy(*CAMPAIGN_MONTH_KEY)
        .agg(F.max(BUDGET_COLUMN).alias(BUDGET_COLUMN), count("*").alias("budgets"))
        .filter(assert_true(col("budgets") == 1, error_message).isNull())
        .drop("budgets")
    )


def attach_budget(df: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add the budget for each row's campaign and ``budget_month``, defaulting to 0."""
    return df.join(
        validate_monthly_budgets(budgets), CAMPAIGN_MONTH_KEY, "left"
    ).fillna(0, [BUDGET_COLUMN])


def budget_month_grid(budgets: DataFrame) -> DataFrame:
    """Return one row per campaign and plan month, with its budget and quarter-to-date total."""
    first_month = budgets.agg(F.min("budget_month")).scalar()
    last_month = budgets.agg(F.max("budget_month")).scalar()
    campaign_plans = (
        validate_monthly_budgets(budgets)
        .groupBy("campaign_id")
        .agg(
            map_from_entries(collect_list(struct("budget_month", BUDGET_COLUMN))).alias(
                "plan"
            )
        )
    )
    month = col("budget_month")
    amount = col(BUDGET_COLUMN)
    qtd_window = Window.partitionBy("campaign_id", trunc(month, "quarter")).orderBy(
        month
    )
    return (
        build_calendar_grid(
            campaign_plans, first_month, last_month, "month", "budget_month"
        )
        .withColumn(BUDGET_COLUMN, try_element_at("plan", month))
        .select(
            month,
            "campaign_id",
            quarter(month).cast("long").alias("quarter"),
            F.month(month).cast("long").alias("month_num"),
            amount.isNotNull().alias("has_budget"),
            zeroifnull(amount).alias(BUDGET_COLUMN),
            money_sum(amount, over=qtd_window).alias("quarter_to_date_budget"),
        )
    )


def budget_month_close(reports: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compare spend with budget per campaign-month, including those missing either one.

    The month of the latest report is still open, so its spend is projected to month end.
    """
    reports = reports.filter(all_not_null(*CAMPAIGN_DAY_KEY))
    monthly_spend = reports.groupBy(
        "campaign_id", month_start("date").alias("budget_month")
    ).agg(
        money_sum("spend").alias("actual_spend"),
        count_distinct_days_in_month("date").alias("report_days"),
    )
    budget = col(BUDGET_COLUMN)
    actual_spend = col("actual_spend")
    projected_spend = when(
        col("budget_month") == month_start("today"),
        actual_spend * days_in_month("today") / dayofmonth("today"),
    ).otherwise(actual_spend)
    status = (
        when(budget.isNull(), "unbudgeted")
        .when(col("report_days") == 0, "unused")
        .when(pence(actual_spend) > pence(budget), "over")
        .otherwise("within")
    )
    return (
        monthly_spend.join(
            validate_monthly_budgets(budgets), CAMPAIGN_MONTH_KEY, "full"
        )
        .fillna(0, ["actual_spend", "report_days"])
        .withColumn("today", reports.agg(F.max("date")).scalar())
        .select(
            "budget_month",
            "campaign_id",
            budget.alias("budget"),
            actual_spend,
            "report_days",
            projected_spend.alias("projected_spend"),
            pence_to_pounds(pence(budget) - pence(actual_spend)).alias(
                "remaining_budget"
            ),
            try_divide(100 * actual_spend, budget).alias("burn_pct"),
            status.alias("status"),
        )
    )
