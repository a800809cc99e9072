"""CRM jobs for recurring revenue, customer health and sales opportunities."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.models import propensity
from funnelmart.operators import accounts, sales, subscriptions
from funnelmart.plans._inputs import read_campaigns
from funnelmart.sources.raw import (
    CONTACTS,
    CONVERSIONS,
    CRM_EVENTS,
    LOGINS,
    OPPORTUNITIES,
    TOUCHPOINTS,
)
from funnelmart.sources.warehouse import Warehouse

VELOCITY_TABLE = "fct_opportunity_velocity"


def mrr_movements(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the monthly bridge from opening to closing MRR."""
    return subscriptions.compute_mrr_movements(
        CRM_EVENTS.with_load_time.read(spark, input_dir), config
    )


def cohort_crm_retention(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute customer retention and net revenue retention by first-payment month."""
    return subscriptions.compute_revenue_retention(
        CRM_EVENTS.with_load_time.read(spark, input_dir), config
    )


def crm_status_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute customer health status transitions and their MRR impact."""
    return subscriptions.compute_status_transitions(
        CRM_EVENTS.with_load_time.read(spark, input_dir)
    )


def opportunity_velocity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write win rate, deal size, cycle length and sales velocity by channel and deal tier."""
    opportunities = OPPORTUNITIES.read(spark, input_dir)
    velocity = sales.opportunity_velocity(
        opportunities, read_campaigns(spark, input_dir), config
    )
    return Warehouse(spark, output_dir).replace(VELOCITY_TABLE, velocity)


def crm_deal_matching(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Match won deals to won conversions, flagging duplicates, unmatched wins and amount mismatches."""
    conversions = CONVERSIONS.with_load_time.read(spark, input_dir)
    return sales.match_deals(OPPORTUNITIES.read(spark, input_dir), conversions, config)


def account_overview(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize touchpoints, funnel progress, open deals, MRR and product usage per account."""
    tables = (
        CONTACTS,
        TOUCHPOINTS,
        CONVERSIONS,
        OPPORTUNITIES,
        CRM_EVENTS.with_load_time,
        LOGINS,
    )
    return accounts.account_overview(
        *(table.read(spark, input_dir) for table in tables), config
    )


def contract_revenue_recognition(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute won revenue by campaign, booked at contract start and recognized over the term."""
    conversions = CONVERSIONS.read(spark, input_dir)
    contracts = sales.build_won_contracts(
        conversions, OPPORTUNITIES.read(spark, input_dir), config
    )
    return sales.recognize_revenue(contracts)


def opportunity_win_model(
    spark: SparkSession,
    input_dir: str,
    config: MarketingConfig = DEFAULT_CONFIG,
    train_before: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Predict the win probability and expected value of each opportunity."""
    opportunities = OPPORTUNITIES.read(spark, input_dir)
    campaigns = read_campaigns(spark, input_dir)
    return propensity.score_opportunities(
        opportunities, campaigns, train_before, config
    )


def churn_risk_model(
    spark: SparkSession,
    input_dir: str,
    config: MarketingConfig = DEFAULT_CONFIG,
    cutoff: dt.date = dt.date(2025, 3, 1),
) -> DataFrame:
    """Predict each paying customer's risk of churning within 90 days of the cutoff."""
    events = CRM_EVENTS.with_load_time.read(spark, input_dir)
    logins = LOGINS.read(spark, input_dir)
    return propensity.score_churn_risk(events, logins, cutoff, config)
