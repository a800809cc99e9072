"""Score planned spend with the revenue and acquisition-cost models, and compare the scenarios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    isnotnull,
    rank,
    struct,
    try_divide,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.dates import calendar_features
from funnelmart.functions.money import money_sum
from funnelmart.models.linear import LinearModel
from funnelmart.operators.mix import build_channel_aggregates, with_adstock
from funnelmart.session import materialize


def _get_lookback_days(
    plan_days: DataFrame, mix: DataFrame, config: MarketingConfig
) -> DataFrame:
    """Return the last ``config.adstock_lags`` rows of actual spend before each scenario starts."""
    spend_cols = [f"spend_{channel.suffix}" for channel in config.adstocked_channels]
    start_dates = plan_days.groupBy("scenario").agg(F.min("date").alias("date"))
    actual_struct = struct("date", *spend_cols).alias("actual")
    actuals = mix.filter(isnotnull("date")).select("date", actual_struct)
    timeline = actuals.join(start_dates.select("date").distinct(), "date", "full")
    date_window = Window.orderBy("date")
    lagged_actuals = (
        expr(f"lag(actual, {lag}) IGNORE NULLS").over(date_window)
        for lag in range(1, config.adstock_lags + 1)
    )
    return (
        timeline.select("date", array_compact(array(*lagged_actuals)).alias("lead_in"))
        .join(start_dates, "date")
        .select("scenario", inline("lead_in"))
    )


def predict_from_spend(
    plans: DataFrame,
    mix: DataFrame,
    revenue_model: LinearModel,
    cac_model: LinearModel,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict revenue and acquisition cost per scenario and planned day.

    Each scenario continues the history in ``mix``, so its initial adstock includes actual spend.
    """
    plan_days = materialize(
        plans.groupBy("scenario", col("plan_date").alias("date")).agg(
            money_sum("planned_spend").alias("planned_spend"),
            *build_channel_aggregates(
                zeroifnull("planned_spend"), zeroifnull("planned_impressions"), config
            ),
        )
    )
    series = plan_days
    if config.adstock_lags:
        series = series.unionByName(
            _get_lookback_days(plan_days, mix, config), allowMissingColumns=True
        )
    return (
        with_adstock(series, config, ["scenario"])
        .filter(isnotnull("planned_spend"))
        .withColumns(calendar_features("date"))
        .select(
            "scenario",
            col("date").alias("plan_date"),
            "planned_spend",
            *(
                f"adstock_spend_{channel.suffix}"
                for channel in config.adstocked_channels
            ),
            revenue_model.score().alias("predicted_revenue"),
            cac_model.score().alias("predicted_cac"),
        )
    )


def _deterministic_sum(column: str) -> Column:
    """Sum as decimals so that row order has no effect and identical scenarios tie exactly."""
    return F.sum(col(column).cast("decimal(38, 14)")).cast("double")


def compare_scenarios(forecast: DataFrame) -> DataFrame:
    """Aggregate to one row per scenario, flagging those Pareto-efficient on revenue and CAC."""
    revenue = col("predicted_revenue")
    revenue_window = Window.orderBy(revenue.desc())
    # A scenario is efficient if it has the lowest CAC among those with at least its revenue, with
    # ties broken by highest revenue.
    sort_key = struct("mean_predicted_cac", (-revenue).alias("shortfall"))
    return (
        forecast.groupBy("scenario")
        .agg(
            count("*").alias("plan_days"),
            money_sum("planned_spend").alias("planned_spend"),
            _deterministic_sum("predicted_revenue").alias("predicted_revenue"),
            (_deterministic_sum("predicted_cac") / count("*")).alias(
                "mean_predicted_cac"
            ),
        )
        .withColumns(
            {
                "predicted_roas": try_divide(revenue, "planned_spend"),
                "revenue_rank": rank().over(revenue_window).cast("long"),
                "is_efficient": sort_key == F.min(sort_key).over(revenue_window),
            }
        )
    )
