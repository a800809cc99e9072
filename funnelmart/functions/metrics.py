"""Marketing metrics. Ratios are null when an operand is null or the divisor is 0."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, dayofmonth, greatest, lit, when, zeroifnull

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig, PacingBand
from funnelmart.functions.columns import ColumnOrName, as_column
from funnelmart.functions.dates import days_in_month
from funnelmart.functions.labels import BURSTY, ZERO_COST
from funnelmart.functions.money import (
    as_fraction,
    money_per_unit,
    pence,
    pence_to_pounds,
    round_half_away_from_zero,
    rounded_percent,
    rounded_ratio,
)

# Values of the pacing_status_alert column.
NOT_PACED = "N/A (Zero-Cost Channel)"
OVERPACING = "OVERPACING (High Burn)"
UNDERPACING = "UNDERPACING (Stalled)"
ON_PACE_BURSTY = "OPTIMAL (Bursty Channel)"
ON_PACE = "OPTIMAL"


def click_dropoff_volume(clicks: ColumnOrName, sessions: ColumnOrName) -> Column:
    """Return the number of clicks that did not result in a session. Nulls are treated as 0."""
    return greatest(zeroifnull(clicks) - zeroifnull(sessions), lit(0))


def click_through_rate(clicks: ColumnOrName, impressions: ColumnOrName) -> Column:
    """Return clicks as a percentage of impressions, to 4 decimal places."""
    return rounded_percent(clicks, impressions, 4)


def conversion_rate(conversions: ColumnOrName, sessions: ColumnOrName) -> Column:
    """Return conversions as a percentage of sessions, to 4 decimal places. May exceed 100."""
    return rounded_percent(conversions, sessions, 4)


def cost_per(spend: ColumnOrName, outcomes: ColumnOrName) -> Column:
    """Return spend per click, lead or demo, to the nearest penny. Null spend is treated as 0."""
    return money_per_unit(zeroifnull(spend), outcomes)


def cac(spend: ColumnOrName, wins: ColumnOrName, is_paid: ColumnOrName) -> Column:
    """Return customer acquisition cost (spend per won deal), or null for unpaid channels."""
    return when(as_column(is_paid), cost_per(spend, wins))


def return_on_spend(revenue: ColumnOrName, spend: ColumnOrName) -> Column:
    """Return revenue per pound spent, to 4 decimal places."""
    return rounded_ratio(pence(revenue), pence(spend), 4)


def roas(revenue: ColumnOrName, spend: ColumnOrName, is_paid: ColumnOrName) -> Column:
    """Compute return on ad spend (ROAS), which is null for unpaid channels."""
    return when(as_column(is_paid), return_on_spend(revenue, spend))


def retention_rate(active_users: ColumnOrName, cohort_users: ColumnOrName) -> Column:
    """Return the percentage of a cohort that was active, to 2 decimal places."""
    return rounded_percent(active_users, cohort_users, 2)


def sales_cycle_days() -> Column:
    """Return days from an opportunity's ``created_date`` to its ``close_date``, or null if negative."""
    days = datediff("close_date", "created_date")
    return when(days >= 0, days)


def linear_pacing_target(budget: ColumnOrName, date: ColumnOrName) -> Column:
    """Return the month-to-date spend target through ``date``, prorating the monthly budget evenly."""
    return pence_to_pounds(
        round_half_away_from_zero(
            pence(budget) * dayofmonth(date) / days_in_month(date)
        )
    )


def budget_burn_pct(spend: ColumnOrName, budget: ColumnOrName) -> Column:
    """Return the percentage of budget spent, to 2 decimal places, or 0 if the budget is null or 0."""
    return zeroifnull(rounded_percent(pence(spend), pence(budget), 2))


def budget_variance(spend: ColumnOrName, target: ColumnOrName) -> Column:
    """Return spend minus target. Positive values indicate overspend."""
    return pence_to_pounds(pence(spend) - pence(target))


def pacing_band_status(
    spend: ColumnOrName, target: ColumnOrName, band: PacingBand, on_pace_label: str
) -> Column:
    """Label spend outside the target's band as overpacing or underpacing, else ``on_pace_label``."""
    spend, target = pence(spend), pence(target)
    lower = as_fraction(band.lower)
    upper = as_fraction(band.upper)
    return (
        when(spend * upper.denominator > target * upper.numerator, OVERPACING)
        .when(spend * lower.denominator < target * lower.numerator, UNDERPACING)
        .otherwise(on_pace_label)
    )


def pacing_status(
    spend: ColumnOrName,
    target: ColumnOrName,
    spend_type: ColumnOrName,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> Column:
    """Return the pacing alert. Bursty channels use a wider band; zero-cost channels are not paced."""
    spend_type = as_column(spend_type)
    return (
        when(spend_type == ZERO_COST, NOT_PACED)
        .when(
            spend_type == BURSTY,
            pacing_band_status(spend, target, config.bursty_band, ON_PACE_BURSTY),
        )
        .otherwise(pacing_band_status(spend, target, config.paid_band, ON_PACE))
    )
