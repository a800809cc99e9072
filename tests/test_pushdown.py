"""Test predicate pushdown and column pruning, and that jobs avoid redundant scans and shuffles."""

import re

import pytest

from funnelmart.jobs import discover_jobs, load_expected_sql
from funnelmart.operators.pacing import budget_pacing
from funnelmart.operators.performance import marketing_performance, compute_win_metrics
from funnelmart.operators.skew import HotKeys
from funnelmart.plans import cohorts, mix
from funnelmart.sources.raw import BUDGETS, CONVERSIONS, SPEND_REPORTS
from tests.support import assert_tables_equal, recorded_plans, run_sql, session_settings

FULL_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_parquet_scans(df, capsys):
    """Return the pushed filters and column names of each Parquet scan in the query plan."""
    df.explain("formatted")
    matches = re.findall(
        r"(?:PushedFilters: (.*)\n)?ReadSchema: (.*)", capsys.readouterr().out
    )
    return [
        (filters, re.findall(r"(\w+):", read_schema))
        for filters, read_schema in matches
    ]


def test_filters_are_pushed_down_and_columns_are_pruned(spark, small_tables, capsys):
    [(filters, columns)] = get_parquet_scans(
        mix.adstock_long_window(spark, small_tables), capsys
    )
    assert "In(channel" in filters and "IsNotNull(date)" in filters
    assert columns == ["date", "campaign_id", "channel", "spend"]


def test_cac_scans_only_closed_won_conversions(spark, small_tables, capsys):
    input_dfs = (
        table.read(spark, small_tables) for table in (SPEND_REPORTS, CONVERSIONS)
    )
    _, (filters, columns) = get_parquet_scans(
        compute_win_metrics(*input_dfs).select("cac"), capsys
    )
    assert "conversion_type,Closed Won" in filters
    assert columns == ["conversion_date", "campaign_id", "conversion_type"]


@pytest.mark.parametrize(
    ("mart", "other"), [(marketing_performance, CONVERSIONS), (budget_pacing, BUDGETS)]
)
def test_spend_reports_are_shuffled_once(spark, odd_tables, capsys, mart, other):
    with session_settings(spark, FULL_PLAN_CONF):
        mart_df = mart(
            SPEND_REPORTS.read(spark, odd_tables), other.read(spark, odd_tables)
        )
        mart_df.explain()
        assert_tables_equal(
            mart_df, run_sql(load_expected_sql(mart.__name__), odd_tables)
        )
    # The spend reports scan is the plan's first leaf, so all operators above it are downstream.
    downstream_plan = capsys.readouterr().out.partition(SPEND_REPORTS.name)[0]
    assert downstream_plan.count("FileScan") == downstream_plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    ["cac_model", "model_evaluation", "spend_plan_forecast", "source_schema_tests"],
)
def test_spend_reports_and_conversions_are_scanned_twice(spark, small_tables, name):
    # Disable AQE so that the plan shows which scans are reused.
    settings = FULL_PLAN_CONF | {"spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, settings), recorded_plans() as plans:
        discover_jobs()[name](spark, small_tables).toArrow()
    for table in (SPEND_REPORTS, CONVERSIONS):
        assert " ".join(plans).count(f"{table.name}.parquet") == 2


def test_cohort_ltv_resolved_detects_hot_keys_once(spark, small_tables, monkeypatch):
    original_measure = HotKeys.measure
    files_per_call = []

    def measure_spy(df, *args):
        files_per_call.append(df.inputFiles())
        return original_measure(df, *args)

    monkeypatch.setattr(HotKeys, "measure", measure_spy)
    with session_settings(spark, FULL_PLAN_CONF):
        cohorts.cohort_ltv_resolved(spark, small_tables)
    [files] = [files for files in files_per_call if CONVERSIONS.name in " ".join(files)]
    assert all(CONVERSIONS.name in file for file in files)
