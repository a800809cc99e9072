"""The performance fact table: daily spend, conversions and revenue per campaign."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnull,
    struct,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions import metrics
from funnelmart.functions.columns import all_not_null
from funnelmart.functions.labels import is_win, paid_channel_flag, won_revenue
from funnelmart.functions.money import money_per_unit, money_sum
from funnelmart.operators.groups import with_lookback_columns
from funnelmart.operators.joins import fits_broadcast, lookup_join
from funnelmart.operators.skew import HotKeys
from funnelmart.sources.raw import SPEND_REPORTS

CAMPAIGN_DAY_KEY = ["campaign_id", "date"]
ROLLING_ROWS = 7
STAGE_COUNT_COLUMNS = [
    "mql_count",
    "demo_request_count",
    "trial_count",
    "closed_won_count",
]

# The columns of the performance table, in their published order.
PERFORMANCE_COLUMNS = [
    "date",
    "campaign_id",
    "channel",
    "source_medium",
    "is_paid_channel",
    "impressions",
    "clicks",
    "sessions",
    "spend",
    "platform_reported_spend",
    "analytical_spend",
    "click_dropoff_volume",
    "total_conversions",
    *STAGE_COUNT_COLUMNS,
    "attributed_revenue",
    "click_through_rate",
    "cost_per_click",
    "conversion_rate",
    "cost_per_mql",
    "cost_per_demo",
    "rolling_7day_avg_spend",
    "cac",
    "roas",
]


def aggregate_daily_funnel(
    conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG, **measures: Column
) -> DataFrame:
    """Aggregate conversions by stage, won revenue and any extra ``measures`` per campaign-day.

    Supports both batch and streaming DataFrames.
    """
    conversion_type = col("conversion_type")
    stages = zip(STAGE_COUNT_COLUMNS, config.funnel)
    return conversions.groupBy("conversion_date", "campaign_id").agg(
        count("*").alias("total_conversions"),
        *(count_if(conversion_type == stage).alias(name) for name, stage in stages),
        money_sum(won_revenue(config)).alias("attributed_revenue"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def attribute_last_touch(
    reports: DataFrame, funnel: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Left join funnel measures to spend reports on campaign and day, filling nulls with zero.

    Conversions on a day without a report are not attributed, and a campaign-day that is reported
    twice is double-counted. ``reconciliation.reconcile_revenue`` measures both effects.
    """
    funnel = funnel.withColumnRenamed("conversion_date", "date")
    measures = [column for column in funnel.columns if column not in CAMPAIGN_DAY_KEY]
    return lookup_join(reports, funnel, CAMPAIGN_DAY_KEY, "left", hot).fillna(
        0, measures
    )


def _attribute_last_touch_windowed(reports: DataFrame, funnel: DataFrame) -> DataFrame:
    """Window-based ``attribute_last_touch`` that leaves the result partitioned by campaign.

    A join would shuffle by campaign and day, so a later window by campaign would shuffle again.
    """
    measures = funnel.drop("conversion_date", "campaign_id").columns
    daily_funnel = funnel.select(
        "campaign_id",
        col("conversion_date").alias("date"),
        struct(*measures).alias("funnel"),
    )
    return (
        reports.unionByName(
            daily_funnel.filter(all_not_null(*CAMPAIGN_DAY_KEY)),
            allowMissingColumns=True,
        )
        .repartition("campaign_id")
        .withColumn(
            "credit", first("funnel", True).over(Window.partitionBy(*CAMPAIGN_DAY_KEY))
        )
        .filter(isnull("funnel"))
        .select(*reports.columns, "credit.*")
        .fillna(0, measures)
    )


def with_efficiency_metrics(
    attributed: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add cost and rate metrics to the output of ``attribute_last_touch``."""
    is_paid = paid_channel_flag(config)
    return attributed.withColumns(
        {
            "is_paid_channel": is_paid,
            "platform_reported_spend": col("spend"),
            "analytical_spend": zeroifnull("spend"),
            "click_dropoff_volume": metrics.click_dropoff_volume("clicks", "sessions"),
            "click_through_rate": metrics.click_through_rate("clicks", "impressions"),
            "cost_per_click": metrics.cost_per("spend", "clicks"),
            "conversion_rate": metrics.conversion_rate("total_conversions", "sessions"),
            "cost_per_mql": metrics.cost_per("spend", "mql_count"),
            "cost_per_demo": metrics.cost_per("spend", "demo_request_count"),
            "cac": metrics.cac("spend", "closed_won_count", is_paid),
            "roas": metrics.roas("attributed_revenue", "spend", is_paid),
        }
    )


def with_rolling_avg_spend(
    reports: DataFrame, window_size: int = ROLLING_ROWS, hot: HotKeys | None = None
) -> DataFrame:
    """Add mean spend over a campaign's last ``window_size`` reports, including the current row.

    Reports are ordered by date and then by their other columns. Rows match calendar days only if a
    campaign reports exactly once per day; see ``campaigns.campaign_day_grid``.
    """
    unique_columns = dict.fromkeys([*SPEND_REPORTS.columns, *reports.columns])
    order_by = [column for column in unique_columns if column != "campaign_id"]

    def build_rolling_avg(campaign_window: WindowSpec) -> dict[str, Column]:
        frame = campaign_window.rowsBetween(1 - window_size, 0)
        avg_spend = money_per_unit(
            money_sum("spend", over=frame), count("*").over(frame)
        )
        return {f"rolling_{window_size}day_avg_spend": avg_spend}

    return with_lookback_columns(
        reports, ["campaign_id"], order_by, window_size - 1, build_rolling_avg, hot
    )


def compute_report_metrics(
    reports: DataFrame, conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the performance fact without its rolling average, saving a shuffle and a sort."""
    attributed = attribute_last_touch(
        reports, aggregate_daily_funnel(conversions, config)
    )
    return with_efficiency_metrics(attributed, config)


def compute_win_metrics(
    reports: DataFrame, conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ``compute_report_metrics`` columns that need only closed-won conversions.

    Wins are a small fraction of all conversions, so there is less data to aggregate.
    """
    return compute_report_metrics(
        reports, conversions.filter(is_win(config)), config
    ).select(
        *reports.columns,
        "is_paid_channel",
        "analytical_spend",
        "closed_won_count",
        "attributed_revenue",
        "cac",
    )


def build_performance_from_funnel(
    reports: DataFrame, funnel: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the performance fact from a daily funnel, appending any extra input columns."""
    hot_keys = HotKeys.measure(reports, ["campaign_id"])
    if hot_keys or fits_broadcast(funnel):
        attributed = attribute_last_touch(
            with_rolling_avg_spend(reports, hot=hot_keys), funnel, hot_keys
        )
    else:
        attributed = with_rolling_avg_spend(
            _attribute_last_touch_windowed(reports, funnel), hot=hot_keys
        )
    extra_columns = [
        column for column in attributed.columns if column not in PERFORMANCE_COLUMNS
    ]
    return with_efficiency_metrics(attributed, config).select(
        *PERFORMANCE_COLUMNS, *extra_columns
    )


def marketing_performance(
    reports: DataFrame, conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per spend report, with last-touch funnel counts, revenue, costs and rates."""
    return build_performance_from_funnel(
        reports, aggregate_daily_funnel(conversions, config), config
    )
