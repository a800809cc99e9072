"""Reallocate spend across campaigns to maximize revenue under diminishing returns.

A campaign with spend S and revenue R is expected to return 2Rx / (x + S) at spend x. At the
optimum, all campaigns strictly within their bounds have the same marginal return. Writing that
return as 1 / level**2 gives x = level * sqrt(2RS) - S, so total spend is a non-decreasing,
piecewise linear function of the level, with a breakpoint at each campaign's lower and upper bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, stack

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.labels import is_win
from funnelmart.functions.money import money_sum
from funnelmart.session import materialize

# Number of bins in the breakpoint histogram. Each pass narrows the search to a single bin.
_HISTOGRAM_BINS = 4_096


def compute_campaign_returns(
    reports: DataFrame, conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return total spend and won revenue for each campaign where both are positive."""
    campaign_spend = reports.groupBy("campaign_id").agg(
        money_sum("spend").alias("current_spend")
    )
    campaign_revenue = (
        conversions.filter(is_win(config))
        .groupBy("campaign_id")
        .agg(money_sum("revenue").alias("current_revenue"))
    )
    return campaign_spend.join(campaign_revenue, "campaign_id").filter(
        "current_spend > 0 AND current_revenue > 0"
    )


def _find_water_filling_level(
    breakpoints: DataFrame, target_spend: float, low: float, high: float
) -> float:
    """Find the level at which total spend above the lower bounds equals ``target_spend``.

    Each breakpoint adds ``slope * (level - at)`` to total spend once the level exceeds ``at``. A
    histogram of the breakpoints gives the total at the start of each bin. The search repeats on
    the bin containing the solution until the solution no longer falls inside a bin's range of
    breakpoints.
    """
    slope, offset = 0.0, 0.0
    while True:
        scale = _HISTOGRAM_BINS / (high - low) if high > low else 0.0
        bins = (
            breakpoints.filter(col("at").between(low, high))
            .groupBy(F.floor((col("at") - low) * scale).alias("bin"))
            .agg(
                F.min("at").alias("first"),
                F.max("at").alias("last"),
                F.sum("slope").alias("slope"),
                F.sum(col("slope") * col("at")).alias("offset"),
            )
            .collect()
        )
        for bin_row in sorted(bins):
            if slope * bin_row.first - offset >= target_spend:
                return (target_spend + offset) / slope if slope > 0 else bin_row.first
            if (slope + bin_row.slope) * bin_row.last - (
                offset + bin_row.offset
            ) > target_spend:
                if bin_row.first == bin_row.last:
                    return bin_row.first
                low, high = bin_row.first, bin_row.last
                break
            slope = slope + bin_row.slope
            offset = offset + bin_row.offset
        else:
            return high


def allocate_budget(
    returns: DataFrame, floor: float = 0.5, ceiling: float = 2.0
) -> DataFrame:
    """Reallocate the current total spend across the output of ``compute_campaign_returns``.

    ``floor`` and ``ceiling`` bound each campaign's allocation as multiples of its current spend.
    """
    if not 0 <= floor <= 1 <= ceiling:
        raise ValueError(
            f"The limits {floor} and {ceiling} must allow the current spend"
        )
    returns = materialize(returns)
    spend = col("current_spend")
    revenue = col("current_revenue")
    slope = sqrt(2 * revenue * spend)
    floor_level = (1 + floor) * spend / slope
    ceiling_level = (1 + ceiling) * spend / slope
    breakpoints = returns.select(
        stack(lit(2), floor_level, slope, ceiling_level, -slope)
    )
    total_spend, low, high = returns.agg(
        money_sum(spend), F.min(floor_level), F.max(ceiling_level)
    ).first()
    level = (
        _find_water_filling_level(
            breakpoints.toDF("at", "slope"), (1 - floor) * total_spend, low, high
        )
        if total_spend
        else 0
    )
    allocated_spend = least(
        greatest(level * slope - spend, floor * spend), ceiling * spend
    )
    return returns.withColumns(
        {
            "allocated_spend": allocated_spend,
            "expected_revenue": 2
            * revenue
            * allocated_spend
            / (allocated_spend + spend),
        }
    )
