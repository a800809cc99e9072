"""Jobs that rebuild, incrementally refresh and publish all marts."""

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.dates import month_start
from funnelmart.functions.money import money_sum
from funnelmart.models.linear import LinearModel
from funnelmart.models.training import ModelInputs
from funnelmart.plans._inputs import snapshot_sources
from funnelmart.plans.forecasting import CAC_MODEL, REVENUE_MODEL
from funnelmart.plans.incremental import INITIAL_LOAD_CUTOFF
from funnelmart.session import run_concurrently, write_scratch
from funnelmart.sources.deliveries import Snapshot
from funnelmart.sources.publishing import publish
from funnelmart.sources.raw import BUDGETS, CONVERSIONS, SPEND_REPORTS
from funnelmart.sources.warehouse import Warehouse
from funnelmart.upkeep.marts import (
    BudgetSnapshot,
    CampaignsMart,
    CohortsMart,
    MixMart,
    PacingMart,
    PerformanceMart,
)
from funnelmart.upkeep.stored_table import StoredTable

RUNS_TABLE = "scheduled_refresh_runs"

_RefreshStep = Callable[[StoredTable], DataFrame]


class MartSpec(NamedTuple):
    """A mart's job name, date column and the amount column used for its control total."""

    job: str
    date: str | None = None
    amount: str | None = None

    def totals(self) -> list[Column]:
        """Return the ``row_count`` and ``control_total`` aggregate expressions."""
        control_total = (
            money_sum(self.amount) if self.amount else lit(None).cast("double")
        )
        return [count("*").alias("row_count"), control_total.alias("control_total")]


MARTS = {
    CampaignsMart.name: MartSpec("dim_campaigns"),
    PerformanceMart.name: MartSpec(
        "marketing_performance", "date", "attributed_revenue"
    ),
    PacingMart.name: MartSpec("budget_pacing", "date", "daily_actual_spend"),
    CohortsMart.name: MartSpec(
        "cohort_ltv_matrix", "acquisition_cohort_month", "gross_period_revenue"
    ),
    MixMart.name: MartSpec("mmm_features", "date", "total_revenue"),
}


@dataclass(frozen=True)
class _Inputs:
    """Snapshots of the marts' source tables, all validated before any write."""

    reports: Snapshot
    conversions: Snapshot
    budgets: BudgetSnapshot

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "_Inputs":
        sources = snapshot_sources(spark, input_dir, SPEND_REPORTS, CONVERSIONS)
        return cls(*sources, BudgetSnapshot(BUDGETS.read(spark, input_dir)))

    def loaded_before(self, cutoff: dt.datetime, all_budgets: bool) -> "_Inputs":
        pre_cutoff_budgets = self.budgets.rows.filter(
            col("budget_month") < cutoff.date()
        )
        budgets = self.budgets if all_budgets else BudgetSnapshot(pre_cutoff_budgets)
        return _Inputs(
            self.reports.before(cutoff), self.conversions.before(cutoff), budgets
        )

    def carry_through(
        self, warehouse: Warehouse, config: MarketingConfig, step: _RefreshStep
    ) -> None:
        """Apply ``step`` to every mart in dependency order."""

        def process_cohort_marts() -> None:
            campaigns = step(CampaignsMart(warehouse, config, self.reports))
            step(CohortsMart(warehouse, config, self.conversions, campaigns))

        def process_performance_marts() -> None:
            step(PerformanceMart(warehouse, config, self.reports, self.conversions))
            step(MixMart(warehouse, config))

        def process_pacing_mart() -> None:
            step(PacingMart(warehouse, config, self.reports, self.budgets))

        run_concurrently(
            warehouse.spark,
            process_cohort_marts,
            process_performance_marts,
            process_pacing_mart,
        )


def _compute_mart_totals(warehouse: Warehouse) -> DataFrame:
    totals = (
        warehouse.read(name).agg(lit(spec.job).alias("job"), *spec.totals())
        for name, spec in MARTS.items()
    )
    return reduce(DataFrame.union, totals)


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the five marts and both models, and return a row count and control total for each.

    Each table and model is replaced atomically, so an interrupted run leaves it either old or new.
    Rerunning with the same ``run_id`` skips completed outputs; without one, everything is rebuilt.
    """
    inputs = _Inputs.read(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    current_run_id = run_id or uuid.uuid4().hex

    def is_done(name: str) -> bool:
        return warehouse.bookmark(name).get("run") == current_run_id

    def train_and_summarize(
        name: str, fit: Callable[[], LinearModel], training_set: DataFrame
    ) -> DataFrame:
        if not is_done(name):
            warehouse.replace(name, fit().to_terms(spark), {"run": current_run_id})
        prediction = LinearModel.from_terms(warehouse.read(name)).score()
        train_df = training_set.filter("is_train")
        return train_df.agg(lit(name), lit("model"), count("*"), F.sum(prediction))

    inputs.carry_through(
        warehouse,
        config,
        lambda mart: (
            mart.read() if is_done(mart.name) else mart.rebuild(run=current_run_id)
        ),
    )
    model_inputs = ModelInputs(
        warehouse.read(PerformanceMart.name), warehouse.read(MixMart.name), config
    )
    model_totals = run_concurrently(
        spark,
        lambda: train_and_summarize(
            REVENUE_MODEL, model_inputs.fit_revenue_model, model_inputs.revenue_set
        ),
        lambda: train_and_summarize(
            CAC_MODEL, model_inputs.fit_cac_model, model_inputs.cac_set
        ),
    )
    kind = lit("table").alias("kind")
    mart_totals = _compute_mart_totals(warehouse).select(
        "job", kind, "row_count", "control_total"
    )
    return reduce(DataFrame.union, model_totals, mart_totals)


def scheduled_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    first_cutoff: dt.datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Apply new reports, conversions and budgets to all five marts, and return their totals.

    The first call performs three runs: run 1 builds missing marts as of the cutoff, run 2 applies
    that day's loads and the remaining budgets, and run 3 catches up. Later calls repeat only
    run 3. No run rolls a mart back to an earlier state.
    """
    inputs = _Inputs.read(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)

    def execute_run(run_number: int, run_inputs: _Inputs, step: _RefreshStep) -> None:
        run_inputs.carry_through(warehouse, config, step)
        totals = _compute_mart_totals(warehouse).select(
            lit(run_number).cast("long").alias("run"), "*"
        )
        if run_number > 1:
            totals = (
                warehouse.read(RUNS_TABLE).filter(col("run") < run_number).union(totals)
            )
        warehouse.replace(RUNS_TABLE, totals, {"run": run_number})

    last_completed_run = warehouse.bookmark(RUNS_TABLE).get("run", 0)
    if last_completed_run < 1:
        execute_run(
            1,
            inputs.loaded_before(first_cutoff, all_budgets=False),
            StoredTable.build_if_missing,
        )
    if last_completed_run < 2:
        next_day = first_cutoff + dt.timedelta(days=1)
        execute_run(
            2, inputs.loaded_before(next_day, all_budgets=True), StoredTable.refresh
        )
    execute_run(3, inputs, StoredTable.refresh)
    return warehouse.read(RUNS_TABLE)


def get_default_reporting_dir(output_dir: str) -> str:
    """Return the default directory for a warehouse's published marts."""
    return f"{output_dir.rstrip('/')}/reporting"


def mart_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: MarketingConfig = DEFAULT_CONFIG,
    reporting_dir: str | None = None,
) -> DataFrame:
    """Refresh the five marts, publish them to fixed paths, and return their monthly totals."""
    warehouse = Warehouse(spark, output_dir)
    _Inputs.read(spark, input_dir).carry_through(warehouse, config, StoredTable.refresh)
    publish_dir = reporting_dir or get_default_reporting_dir(warehouse.root)

    def publish_and_summarize(name: str, spec: MartSpec) -> DataFrame:
        month = month_start(spec.date or lit(None)).alias("month")
        published = publish(warehouse.read(name), publish_dir, name)
        return published.groupBy(lit(name).alias("table_name"), month).agg(
            *spec.totals()
        )

    # Materialize the totals, since the next publish overwrites the files they are computed from.
    return write_scratch(
        reduce(DataFrame.union, map(publish_and_summarize, MARTS, MARTS.values()))
    )
