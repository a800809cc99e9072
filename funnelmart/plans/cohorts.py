"""Jobs for acquisition cohort analysis."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.operators import cohorts, identity, retention
from funnelmart.operators.campaigns import dim_campaigns
from funnelmart.operators.skew import NO_HOT_KEYS
from funnelmart.plans._inputs import read_campaigns
from funnelmart.sources.raw import CONTACTS, CONVERSIONS, LOGINS, SPEND_REPORTS
from funnelmart.sources.warehouse import Warehouse

PERSONS_TABLE = "dim_persons"


def user_lifecycle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each conversion with its user's acquisition details and cohort age, for drill-down."""
    return cohorts.user_lifecycle(CONVERSIONS.read(spark, input_dir))


def funnel_velocity(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute user counts and time to convert from each funnel stage to later ones, per cohort."""
    return retention.funnel_velocity(CONVERSIONS.read(spark, input_dir), config)


def ltv_cac_payback(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each channel cohort's LTV with its acquisition cost, and find the payback period."""
    conversions = CONVERSIONS.read(spark, input_dir)
    reports = SPEND_REPORTS.read(spark, input_dir)
    return retention.ltv_cac_payback(
        conversions, reports, dim_campaigns(reports), config
    )


def channel_ltv_curves(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute LTV per user by channel and age, using only cohorts that have reached each age."""
    conversions = CONVERSIONS.read(spark, input_dir)
    return retention.channel_ltv_curves(
        conversions, read_campaigns(spark, input_dir), config
    )


def cohort_ltv_forecast(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast the LTV of recent cohorts from older cohorts in the same channel."""
    conversions = CONVERSIONS.read(spark, input_dir)
    return retention.forecast_ltv(conversions, read_campaigns(spark, input_dir), config)


def cohort_login_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute cohort retention from product logins."""
    conversions = CONVERSIONS.read(spark, input_dir)
    logins = LOGINS.read(spark, input_dir)
    return retention.compute_login_retention(
        conversions, logins, read_campaigns(spark, input_dir)
    )


def approx_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute retention by acquisition month and age, across all campaigns.

    Downstream consumers accept estimates, hence the ``approx_`` prefix, but the values are exact.
    """
    monthly_retention = retention.compute_monthly_retention(
        CONVERSIONS.read(spark, input_dir)
    )
    return monthly_retention.withColumnsRenamed(
        {"active_users": "approx_active_users", "retention_pct": "approx_retention_pct"}
    )


def identity_resolution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the user-to-person mapping, linking ids transitively by shared emails and devices."""
    contacts = CONTACTS.read(spark, input_dir)
    conversions = CONVERSIONS.read(spark, input_dir)
    persons = identity.resolve_identities(contacts, conversions)
    return Warehouse(spark, output_dir).replace(PERSONS_TABLE, persons)


def cohort_ltv_resolved(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the cohort matrix by person id, so a buyer with several user ids is acquired once."""
    conversions = CONVERSIONS.read(spark, input_dir)
    campaigns = read_campaigns(spark, input_dir)
    # With one row per user and month, the join cannot be skewed by a hot user.
    user_months = cohorts.aggregate_user_months(conversions, config)
    person_months = identity.remap_to_person_ids(
        user_months, CONTACTS.read(spark, input_dir), NO_HOT_KEYS
    )
    cohort_cells = cohorts.aggregate_cohort_cells(
        cohorts.merge_user_months(person_months)
    )
    return cohorts.with_lifetime_value(cohort_cells, campaigns)
