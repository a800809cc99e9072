"""Marketing mix modeling (MMM) jobs: adstock, saturation, response and channel contributions."""

from pyspark.sql import DataFrame, SparkSession

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.models import contributions, response
from funnelmart.operators import mix
from funnelmart.plans._inputs import read_win_metrics
from funnelmart.session import write_scratch
from funnelmart.sources.raw import CONVERSIONS, SPEND_REPORTS, build_market_days_table
from funnelmart.sources.warehouse import Warehouse

MIX_MODEL = "mix_model"
MARKET_MODELS = "market_mix_models"


def adstock_long_window(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each paid campaign's adstocked spend over four- and eight-week calendar windows."""
    return mix.compute_long_window_adstock(SPEND_REPORTS.read(spark, input_dir), config)


def hill_saturation(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute spend saturation for each paid campaign-day using its channel's Hill curve."""
    return mix.compute_hill_saturation(SPEND_REPORTS.read(spark, input_dir), config)


def free_channel_adstock(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute daily session-based adstock for zero-cost channels."""
    return mix.free_channel_adstock(SPEND_REPORTS.read(spark, input_dir), config)


def adstock_decay_calibration(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Grid-search adstock decay rates, scoring each on how well it predicts holdout revenue."""
    daily_metrics = mix.pivot_by_channel(
        read_win_metrics(spark, input_dir, config), config
    )
    return response.calibrate_decays(daily_metrics, config)


def campaign_response_models(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Model each paid campaign's daily conversions as a function of its adstocked spend."""
    reports = SPEND_REPORTS.read(spark, input_dir)
    conversions = CONVERSIONS.read(spark, input_dir)
    return response.fit_campaign_response(reports, conversions, config)


def _compute_contributions(
    daily_series: DataFrame,
    warehouse: Warehouse,
    model_table: str,
    config: MarketingConfig,
) -> DataFrame:
    channels = [channel.suffix for channel in config.mix_channels]
    calendar = write_scratch(
        contributions.build_model_calendar(daily_series, channels, config.eval_fraction)
    )
    terms = warehouse.replace(
        model_table, contributions.fit_mix_models(calendar, channels)
    )
    return contributions.compute_channel_contributions(calendar, terms, channels)


def mmm_channel_contributions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Save an MMM with fitted adstock and saturation, and decompose daily revenue by channel."""
    daily_series = contributions.build_company_series(
        read_win_metrics(spark, input_dir, config), config
    )
    decomposition = _compute_contributions(
        daily_series, Warehouse(spark, output_dir), MIX_MODEL, config
    )
    return decomposition.drop(contributions.SERIES)


def market_mix_contributions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Save an MMM per reseller market, and decompose each market's daily revenue by channel."""
    channels = [channel.suffix for channel in config.mix_channels]
    daily_series = build_market_days_table(channels).read(spark, input_dir)
    daily_series = daily_series.toDF(
        contributions.SERIES, "date", "total_revenue", *channels
    )
    decomposition = _compute_contributions(
        daily_series, Warehouse(spark, output_dir), MARKET_MODELS, config
    )
    return decomposition.withColumnRenamed(contributions.SERIES, "market_id")
