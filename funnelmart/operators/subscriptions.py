"""Monthly recurring revenue (MRR) and customer health, from CRM status changes.

Only months in which a customer has an event are processed. Totals for the other months come from
running sums of the changes, which avoids a cross join of customers and months.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    first,
    isnotnull,
    lag,
    struct,
    when,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null, total
from funnelmart.functions.dates import month_from_number, month_number
from funnelmart.functions.labels import has_status
from funnelmart.operators.calendars import fill_gaps
from funnelmart.operators.groups import last_per_group, with_lookback_columns
from funnelmart.operators.skew import repartition_unless_skewed

MRR = "monthly_recurring_revenue"

# Sort order of a user's events, nulls first.
EVENT_ORDER = ["status_change_date", "loaded_at", "customer_status", MRR]


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep status changes with a non-null user and date."""
    return events.filter(all_not_null("user_id", "status_change_date"))


def customer_status(
    events: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each user's latest status and MRR, regardless of arrival order. Supports streaming."""
    latest_event = F.max(struct(*EVENT_ORDER))
    return (
        filter_valid_events(events)
        .groupBy("user_id")
        .agg(
            latest_event["status_change_date"].alias("status_change_date"),
            latest_event["customer_status"].alias("customer_status"),
            zeroifnull(latest_event[MRR]).alias(MRR),
            F.min("status_change_date").alias("first_event_date"),
            bool_or(has_status(config.statuses.churned)).alias("ever_churned"),
        )
    )


def _compute_monthly_mrr_changes(
    events: DataFrame, config: MarketingConfig
) -> DataFrame:
    """Compute MRR ``before`` and ``after`` each user-month with an event, and the first paid month.

    Churned users and null or negative amounts count as zero MRR.
    """
    events_with_month = filter_valid_events(events).withColumn(
        "month", month_number("status_change_date")
    )
    is_paying = (col(MRR) > 0) & ~has_status(config.statuses.churned)
    user_window = Window.partitionBy("user_id").orderBy("month")
    return (
        last_per_group(
            repartition_unless_skewed(events_with_month, ["user_id"]),
            ["user_id", "month"],
            EVENT_ORDER,
        )
        .withColumn("after", when(is_paying, col(MRR)).otherwise(0))
        .select(
            "month",
            "after",
            lag("after", 1, 0).over(user_window).alias("before"),
            F.min(when(col("after") > 0, col("month")))
            .over(user_window)
            .alias("first_paid"),
        )
    )


def _build_net_change_aggregates() -> list[Column]:
    """Build the net MRR and paying-customer aggregates over ``_compute_monthly_mrr_changes``."""
    mrr_before = col("before")
    mrr_after = col("after")
    return [
        F.sum(mrr_after - mrr_before).alias("net_mrr"),
        F.sum((mrr_after > 0).cast("int") - (mrr_before > 0).cast("int")).alias(
            "net_customers"
        ),
    ]


def compute_mrr_movements(
    events: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the monthly bridge from opening to closing MRR."""
    mrr_before = col("before")
    mrr_after = col("after")
    is_first_paid_month = col("month") == col("first_paid")
    movement_conditions = {
        "new_mrr": is_first_paid_month,
        "reactivated_mrr": (mrr_before == 0) & ~is_first_paid_month,
        "expansion_mrr": (mrr_before > 0) & (mrr_after > mrr_before),
        "contraction_mrr": (mrr_after > 0) & (mrr_after < mrr_before),
        "churned_mrr": mrr_after == 0,
    }
    abs_change = F.abs(mrr_after - mrr_before)
    monthly_totals = (
        _compute_monthly_mrr_changes(events, config)
        .groupBy("month")
        .agg(
            *(
                total(when(condition, abs_change)).alias(name)
                for name, condition in movement_conditions.items()
            ),
            *_build_net_change_aggregates(),
        )
    )
    running_window = Window.orderBy("month")
    closing_mrr = F.sum("net_mrr").over(running_window)
    return fill_gaps(monthly_totals, [], "month").select(
        month_from_number("month").alias("month"),
        (closing_mrr - col("net_mrr")).alias("opening_mrr"),
        *movement_conditions,
        closing_mrr.alias("closing_mrr"),
        F.sum("net_customers").over(running_window).alias("paying_customers"),
    )


def compute_revenue_retention(
    events: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute customer and net revenue retention by first paid month and age, to the last event."""
    cohort = col("first_paid")
    cohort_changes = (
        _compute_monthly_mrr_changes(events, config)
        .filter(cohort.isNotNull())
        .groupBy(cohort, (col("month") - cohort).alias("age_month"))
        .agg(*_build_net_change_aggregates())
    )
    last_month = (
        filter_valid_events(events)
        .agg(month_number(F.max("status_change_date")))
        .scalar()
    )
    running_window = Window.partitionBy(cohort).orderBy("age_month")
    return (
        fill_gaps(
            cohort_changes, ["first_paid"], "age_month", through=last_month - cohort
        )
        .select(
            month_from_number(cohort).alias("cohort_month"),
            "age_month",
            first("net_customers").over(running_window).alias("cohort_customers"),
            first("net_mrr").over(running_window).alias("starting_mrr"),
            F.sum("net_customers").over(running_window).alias("paying_customers"),
            F.sum("net_mrr").over(running_window).alias("mrr"),
        )
        .withColumn(
            "customer_retention_pct",
            100 * col("paying_customers") / col("cohort_customers"),
        )
        .withColumn(
            "net_revenue_retention_pct", 100.0 * col("mrr") / col("starting_mrr")
        )
    )


def compute_status_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency, mean duration and MRR change of each status transition."""

    def lag_event(user_window: WindowSpec) -> dict[str, Column]:
        return {"previous": lag(struct(*EVENT_ORDER)).over(user_window)}

    status_events = filter_valid_events(events).filter(isnotnull("customer_status"))
    previous = col("previous")
    # Duplicate events are adjacent after sorting, so they can be dropped without another shuffle.
    transitions = with_lookback_columns(
        status_events, ["user_id"], EVENT_ORDER, 1, lag_event
    ).filter(previous != struct(*EVENT_ORDER))
    transition_stats = transitions.groupBy(
        previous["customer_status"].alias("from_status"),
        col("customer_status").alias("to_status"),
    ).agg(
        count("*").alias("transitions"),
        count_distinct("user_id").alias("users"),
        avg(datediff("status_change_date", previous["status_change_date"])).alias(
            "mean_days"
        ),
        F.sum(zeroifnull(MRR) - zeroifnull(previous[MRR])).alias("mrr_change"),
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return transition_stats.select(
        "from_status",
        "to_status",
        "transitions",
        "users",
        share.alias("share"),
        "mean_days",
        "mrr_change",
    )
