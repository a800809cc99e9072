"""Train, save, evaluate and apply the revenue and customer acquisition cost (CAC) models.

Jobs that apply a model load it from the warehouse by name, training it first if it is missing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.models import forecast, training
from funnelmart.models.backtest import backtest
from funnelmart.models.linear import LinearModel, evaluate_model, global_explain
from funnelmart.operators.mix import mmm_features
from funnelmart.plans._inputs import read_win_metrics
from funnelmart.session import materialize, run_concurrently
from funnelmart.sources.raw import OPPORTUNITIES, SPEND_PLANS
from funnelmart.sources.warehouse import Warehouse

REVENUE_MODEL = "revenue_model"
CAC_MODEL = "cac_model"
CAC_CRM_MODEL = "cac_model_crm"


def _read_model_inputs(
    spark: SparkSession, input_dir: str, config: MarketingConfig
) -> training.ModelInputs:
    performance = read_win_metrics(spark, input_dir, config)
    mix_features = materialize(mmm_features(performance, config))
    return training.ModelInputs(performance, mix_features, config)


def _load_model(
    warehouse: Warehouse, name: str, fit: Callable[[], LinearModel]
) -> LinearModel:
    if not warehouse.exists(name):
        warehouse.replace(name, fit().to_terms(warehouse.spark))
    return LinearModel.from_terms(warehouse.read(name))


def _load_both_models(
    warehouse: Warehouse, inputs: training.ModelInputs
) -> list[LinearModel]:
    return run_concurrently(
        warehouse.spark,
        lambda: _load_model(warehouse, REVENUE_MODEL, inputs.fit_revenue_model),
        lambda: _load_model(warehouse, CAC_MODEL, inputs.fit_cac_model),
    )


def _union_model_results(
    revenue_results: DataFrame, cac_results: DataFrame
) -> DataFrame:
    return revenue_results.select(lit(REVENUE_MODEL).alias("model"), "*").unionByName(
        cac_results.select(lit(CAC_MODEL).alias("model"), "*")
    )


def revenue_training_set(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the revenue model's daily features and label, with a time-based train/test split."""
    mix_features = mmm_features(read_win_metrics(spark, input_dir, config), config)
    return training.revenue_training_set(mix_features, config)


def cac_training_set(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each paid campaign-day's CAC to daily features, with a time-based train/test split."""
    performance = read_win_metrics(spark, input_dir, config)
    return training.cac_training_set(
        mmm_features(performance, config), performance, config
    )


def revenue_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save the daily revenue model, and return its weights."""
    model = _read_model_inputs(spark, input_dir, config).fit_revenue_model()
    return Warehouse(spark, output_dir).replace(REVENUE_MODEL, model.to_terms(spark))


def cac_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save the CAC model, and return its weights."""
    model = _read_model_inputs(spark, input_dir, config).fit_cac_model()
    return Warehouse(spark, output_dir).replace(CAC_MODEL, model.to_terms(spark))


def cac_model_crm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save the CAC model with added CRM features: deal size, fit and sales cycle."""
    opportunities = OPPORTUNITIES.read(spark, input_dir)
    cac_set = _read_model_inputs(spark, input_dir, config).cac_set
    dataset = materialize(training.with_crm_features(cac_set, opportunities))
    model = training.fit_cac_model(dataset, config, training.CRM_FEATURES)
    holdout_metrics = evaluate_model(
        model, dataset.filter(~col("is_train")), training.CAC_LABEL
    )
    terms = Warehouse(spark, output_dir).replace(CAC_CRM_MODEL, model.to_terms(spark))
    return terms.drop("training_mean").withColumn(
        "eval_r2", holdout_metrics.agg(F.max("r2")).scalar()
    )


def model_evaluation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute error metrics for both saved models on the training and out-of-time holdout sets."""
    inputs = _read_model_inputs(spark, input_dir, config)
    revenue, cac = _load_both_models(Warehouse(spark, output_dir), inputs)
    revenue_metrics = evaluate_model(
        revenue, inputs.revenue_set, training.REVENUE_LABEL
    )
    cac_metrics = evaluate_model(cac, inputs.cac_set, training.CAC_LABEL)
    return _union_model_results(revenue_metrics, cac_metrics)


def model_backtest(
    spark: SparkSession, input_dir: str, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly forecast errors for both models using an expanding-window backtest."""
    inputs = _read_model_inputs(spark, input_dir, config)
    return _union_model_results(
        backtest(inputs.revenue_set, config.revenue_features, training.REVENUE_LABEL),
        backtest(inputs.cac_set, config.cac_features, training.CAC_LABEL),
    )


def cac_global_explain(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rank the saved CAC model's features by importance on the holdout set."""
    inputs = _read_model_inputs(spark, input_dir, config)
    model = _load_model(Warehouse(spark, output_dir), CAC_MODEL, inputs.fit_cac_model)
    return global_explain(model, inputs.cac_set.filter(~col("is_train")))


def spend_plan_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Forecast daily revenue and CAC for each spend plan using the saved models."""
    plans = SPEND_PLANS.read(spark, input_dir)
    inputs = _read_model_inputs(spark, input_dir, config)
    revenue, cac = _load_both_models(Warehouse(spark, output_dir), inputs)
    return forecast.predict_from_spend(plans, inputs.mix, revenue, cac, config)


def spend_scenario_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rank the spend plans and flag those that are Pareto-optimal on revenue and cost."""
    return forecast.compare_scenarios(
        spend_plan_forecast(spark, input_dir, output_dir, config)
    )
