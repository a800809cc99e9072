"""Jobs that attribute won deals to the marketing touches that led to them."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.operators import attribution, journeys, markov
from funnelmart.plans._inputs import read_campaigns
from funnelmart.sources.raw import CONTACTS, CONVERSIONS, SPEND_REPORTS, TOUCHPOINTS
from funnelmart.sources.warehouse import Warehouse

LINEAR_TABLE = "fct_attribution_linear"
POSITION_TABLE = "fct_attribution_position"
COMPARISON_TABLE = "fct_attribution_comparison"


def _read_conversions_and_touches(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return CONVERSIONS.read(spark, input_dir), TOUCHPOINTS.read(spark, input_dir)


def attribution_linear(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write monthly campaign credits, splitting each win equally across its touches."""
    touch_credits = attribution.compute_touch_credits(
        *_read_conversions_and_touches(spark, input_dir), config
    )
    monthly_credits = attribution.aggregate_monthly_credits(
        touch_credits, attribution.LINEAR
    )
    return Warehouse(spark, output_dir).replace(LINEAR_TABLE, monthly_credits)


def attribution_position(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write monthly campaign credits, split 40/20/40 across first, middle and last touches."""
    touch_credits = attribution.compute_touch_credits(
        *_read_conversions_and_touches(spark, input_dir), config
    )
    monthly_credits = attribution.aggregate_monthly_credits(
        touch_credits, attribution.POSITION
    )
    return Warehouse(spark, output_dir).replace(POSITION_TABLE, monthly_credits)


def attribution_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write a comparison of each channel's revenue and return under three attribution models."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    comparison = attribution.compare_attribution_models(
        *_read_conversions_and_touches(spark, input_dir), reports, config
    )
    return Warehouse(spark, output_dir).replace(COMPARISON_TABLE, comparison)


def account_attribution(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute campaign credits per account, using the touches of all its contacts."""
    conversions, touches = _read_conversions_and_touches(spark, input_dir)
    contacts = CONTACTS.read(spark, input_dir)
    return attribution.compute_account_credits(conversions, touches, contacts, config)


def journey_paths(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top 100 channel paths by number of wins."""
    conversions, touches = _read_conversions_and_touches(spark, input_dir)
    return journeys.get_top_paths(
        conversions, touches, read_campaigns(spark, input_dir), config
    )


def attribution_markov(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute wins to channels by removal effect: the drop in win probability without each."""
    conversions, touches = _read_conversions_and_touches(spark, input_dir)
    transitions = markov.count_channel_transitions(
        conversions, touches, read_campaigns(spark, input_dir), config
    )
    return markov.compute_removal_effects(transitions)
