"""Test that refresh and load jobs are idempotent, restartable and independent of batch boundaries."""

import random

import pytest

from funnelmart.jobs import discover_jobs, load_expected_sql
from funnelmart.operators.performance import PERFORMANCE_COLUMNS
from funnelmart.plans import loading
from funnelmart.plans.refresh import MARTS, full_refresh, scheduled_refresh
from funnelmart.sources import raw
from funnelmart.sources.warehouse import Warehouse
from funnelmart.upkeep.marts import PerformanceMart
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_tables_equal,
    run_in_threads,
    to_multiset,
    append_raw_file,
    compute_expected_pdf,
    make_df,
    parse_timestamp,
    run_sql,
    stop_at_commit,
)

JOBS = discover_jobs()
# Commit at which to interrupt each job's second refresh: its changes are written but not yet in effect.
CRITICAL_COMMITS = {
    "performance_incremental_refresh": 4,
    "pacing_incremental_refresh": 2,
    "cohort_incremental_refresh": 4,
    "mmm_incremental_refresh": 6,
}
FULL_REBUILD_JOBS = {
    "performance_incremental_refresh": "marketing_performance",
    "pacing_incremental_refresh": "budget_pacing",
    "cohort_incremental_refresh": "cohort_ltv_matrix",
    "conversion_feed_merge": "conversion_feed_merge",
    "spend_restatement_upsert": "spend_restatement_upsert",
}


def write_rows_loaded_between(input_dir, start, end):
    """Append edge-case rows loaded in [start, end). An empty start also writes tables without loaded_at."""
    for table, rows in generate_edge_case_rows(seed=2):
        if "loaded_at" in table.columns:
            append_raw_file(
                input_dir,
                table,
                [row for row in rows if start <= row[-1].isoformat() < end],
            )
        elif not start:
            append_raw_file(input_dir, table, rows)


def test_full_refresh_resumes_after_interruption_and_is_never_rolled_back(
    spark, odd_tables, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    with stop_at_commit(4):
        full_refresh(spark, odd_tables, tmp_path, run_id="nightly")
    committed_tables = [
        path.name for path in tmp_path.iterdir() if warehouse.exists(path.name)
    ]
    committed_folders = {name: warehouse.folders(name) for name in committed_tables}
    assert 3 <= len(committed_folders) < 7

    summary = full_refresh(spark, odd_tables, tmp_path, run_id="nightly").collect()
    assert {
        name: warehouse.folders(name) for name in committed_folders
    } == committed_folders

    def compute_totals(name, column):
        pdf = compute_expected_pdf(name, odd_tables)
        pdf = pdf[pdf.is_train] if "is_train" in pdf else pdf
        return len(pdf), pytest.approx(pdf[column].sum()) if column else None

    assert {row.job: tuple(row)[1:] for row in summary} == {
        "dim_campaigns": ("table", *compute_totals("dim_campaigns", None)),
        "marketing_performance": (
            "table",
            *compute_totals("marketing_performance", "attributed_revenue"),
        ),
        "budget_pacing": (
            "table",
            *compute_totals("budget_pacing", "daily_actual_spend"),
        ),
        "cohort_ltv_matrix": (
            "table",
            *compute_totals("cohort_ltv_matrix", "gross_period_revenue"),
        ),
        "mmm_features": ("table", *compute_totals("mmm_features", "total_revenue")),
        "revenue_model": (
            "model",
            *compute_totals("revenue_training_set", "total_revenue"),
        ),
        "cac_model": ("model", *compute_totals("cac_training_set", "cac")),
    }

    bookmarks = {name: warehouse.bookmark(name) for name in MARTS}
    JOBS["performance_incremental_refresh"](spark, odd_tables, tmp_path)
    scheduled_refresh(spark, odd_tables, tmp_path)
    assert {name: warehouse.bookmark(name) for name in MARTS} == bookmarks


def test_full_refresh_validates_all_inputs_before_writing(spark, tmp_path):
    append_raw_file(tmp_path, raw.SPEND_REPORTS, [])
    append_raw_file(tmp_path, raw.CONVERSIONS, [])
    append_raw_file(
        tmp_path, raw.RawTable(raw.BUDGETS.name, {"campaign_id": "bigint"}), []
    )
    with pytest.raises(raw.SchemaError, match="budget_month"):
        full_refresh(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.fixture(scope="module")
def stopped_and_repeated(spark, tmp_path_factory):
    input_dirs = {name: tmp_path_factory.mktemp(name) for name in CRITICAL_COMMITS}

    def prepare_job(name):
        input_dir = input_dirs[name]

        def refresh():
            return JOBS[name](
                spark,
                input_dir,
                input_dir / "out",
                first_cutoff=parse_timestamp("2025-05-01"),
            )

        write_rows_loaded_between(input_dir, "", "2025-06-01")
        refresh()
        write_rows_loaded_between(input_dir, "2025-06-01", "9999")
        return input_dir, refresh

    prepared = {
        name: future.result()
        for name, future in run_in_threads(prepare_job, input_dirs).items()
    }
    for name, (_, refresh) in prepared.items():
        with stop_at_commit(CRITICAL_COMMITS[name]):
            refresh()
    return input_dirs, run_in_threads(
        lambda name: [prepared[name][1]().toArrow() for _ in range(2)], input_dirs
    )


@pytest.mark.parametrize("name", CRITICAL_COMMITS)
def test_incremental_refresh_recovers_from_interruption_and_is_idempotent(
    stopped_and_repeated, name
):
    input_dirs, futures = stopped_and_repeated
    for result in futures[name].result():
        assert_tables_equal(result, run_sql(load_expected_sql(name), input_dirs[name]))


@pytest.fixture(scope="module")
def delivered_backwards(spark, tmp_path_factory):
    """Run each job on half of the latest load, then again after the rest and all earlier loads arrive."""
    input_dir = tmp_path_factory.mktemp("backwards")
    for is_first_batch in (True, False):
        for table, rows in generate_edge_case_rows(seed=2):
            if "loaded_at" in table.columns:
                rows.sort(key=lambda row: row[-1], reverse=True)
                split_index = sum(row[-1] == rows[0][-1] for row in rows) // 2
                append_raw_file(
                    input_dir,
                    table,
                    rows[:split_index] if is_first_batch else rows[split_index:],
                )
            elif is_first_batch:
                append_raw_file(input_dir, table, rows)
        futures = run_in_threads(
            lambda name: JOBS[name](spark, input_dir, input_dir / name),
            FULL_REBUILD_JOBS,
        )
        results = {name: future.result() for name, future in futures.items()}
    return input_dir, results


@pytest.mark.parametrize("name", FULL_REBUILD_JOBS)
def test_split_and_out_of_order_loads_match_full_rebuild(delivered_backwards, name):
    input_dir, results = delivered_backwards
    expected = run_sql(load_expected_sql(FULL_REBUILD_JOBS[name]), input_dir)
    assert_tables_equal(results[name].select(expected.column_names), expected)


def test_late_first_conversion_and_channel_change_update_existing_cohorts(
    spark, tmp_path
):
    conversions = raw.CONVERSIONS.with_load_time
    append_raw_file(
        tmp_path,
        raw.SPEND_REPORTS,
        [(None, campaign_id, "Email") for campaign_id in (1, 2, 3)],
    )
    append_raw_file(
        tmp_path,
        conversions,
        [(2, "2025-04-10", 1, "mover", "Closed Won", 9, "2025-04-11")],
    )
    append_raw_file(
        tmp_path,
        conversions,
        [(3, "2025-04-10", 3, "stayer", "MQL", None, "2025-04-11")],
    )
    JOBS["cohort_incremental_refresh"](spark, tmp_path, tmp_path / "out")

    append_raw_file(tmp_path, raw.SPEND_REPORTS, [(None, 3, "Events")])
    append_raw_file(
        tmp_path,
        conversions,
        [(1, "2025-02-01", 2, "mover", "MQL", None, "2025-06-09")],
    )
    matrix_df = JOBS["cohort_incremental_refresh"](spark, tmp_path, tmp_path / "out")
    columns = ["acquisition_campaign_id", "acquisition_channel", "cohort_age_month"]
    assert to_multiset(
        matrix_df.select(*columns, "cumulative_cohort_revenue", "previous_active_users")
    ) == to_multiset(
        [(2, "Email", 0, 0, None), (2, "Email", 2, 9, None), (3, "Events", 0, 0, 1)]
    )


def test_refresh_writes_changed_rows_to_separate_table(spark, tmp_path):
    initial_rows = [
        (f"2025-05-{n:02d}", c, *[None] * 6, "2025-05-31")
        for n in range(1, 31)
        for c in (1, 2)
    ]
    late_row = ("2025-05-28", 2, *[None] * 4, 70, None, "2025-06-05")
    append_raw_file(
        tmp_path, raw.SPEND_REPORTS.with_load_time, [*initial_rows, late_row]
    )
    append_raw_file(tmp_path, raw.CONVERSIONS.with_load_time, [])
    JOBS["performance_incremental_refresh"](spark, tmp_path, tmp_path / "out")
    warehouse = Warehouse(spark, tmp_path / "out")
    mart_df, changes_df = map(
        warehouse.read, [PerformanceMart.name, f"{PerformanceMart.name}_changes"]
    )
    assert (mart_df.count(), changes_df.count()) == (61, 4)
    assert mart_df.columns == PERFORMANCE_COLUMNS


def test_feed_records_are_accepted_or_quarantined_exactly_once(
    spark, odd_tables, tmp_path
):
    for _ in range(2):
        loading.conversion_feed_load(spark, odd_tables, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    parsed_sql = load_expected_sql("conversion_feed_load")
    assert_tables_equal(
        warehouse.read(loading.ACCEPTED_FEED_TABLE).drop("received_at"),
        run_sql(f"FROM ({parsed_sql}) WHERE reject_reason IS NULL", odd_tables).drop(
            "reject_reason"
        ),
    )
    rejected_raw_sql = f"""
        SELECT f.*, reject_reason FROM conversion_feed_raw f JOIN ({parsed_sql}) USING (feed_id)
        WHERE reject_reason IS NOT NULL"""
    assert_tables_equal(
        warehouse.read(loading.REJECTED_FEED_TABLE),
        run_sql(rejected_raw_sql, odd_tables),
    )


def test_feed_merge_handles_interruption_new_source_rows_and_rerun(spark, tmp_path):
    write_rows_loaded_between(tmp_path, "", "2025-05-20")
    with stop_at_commit(2):
        loading.conversion_feed_merge(spark, tmp_path, tmp_path / "out")
    loading.conversion_feed_merge(spark, tmp_path, tmp_path / "out")
    write_rows_loaded_between(tmp_path, "2025-05-20", "9999")
    expected = run_sql(load_expected_sql("conversion_feed_merge"), tmp_path)
    for _ in range(2):
        merged_df = loading.conversion_feed_merge(spark, tmp_path, tmp_path / "out")
        assert_tables_equal(merged_df, expected)


def test_upsert_reports_handles_overlapping_and_out_of_order_batches(spark, tmp_path):
    table, rows = generate_edge_case_rows(seed=2)[0]
    append_raw_file(tmp_path, table, rows)
    random.Random(0).shuffle(rows)
    warehouse = Warehouse(spark, tmp_path / "out")
    for batch in (rows[400:], rows[:500], rows[400:]):
        loading.upsert_reports(warehouse, make_df(spark, table, batch))
    assert_tables_equal(
        warehouse.read(loading.CURRENT_REPORTS_TABLE),
        run_sql(load_expected_sql("spend_restatement_upsert"), tmp_path),
    )
    null_key_sql = "SELECT DISTINCT * FROM marketing_perf_raw WHERE date IS NULL OR campaign_id IS NULL"
    assert_tables_equal(
        warehouse.read(loading.REJECTED_REPORTS_TABLE), run_sql(null_key_sql, tmp_path)
    )
