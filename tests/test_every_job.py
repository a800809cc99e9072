"""Test that jobs match their reference SQL on realistic, edge-case and empty tables.

Also check that their query plans are scalable.
"""

import inspect
import re

import pytest

from funnelmart.jobs import discover_jobs, load_expected_sql
from funnelmart.streaming.sinks import StreamOptions
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    run_in_threads,
    append_raw_file,
    recorded_plans,
    run_sql,
    session_settings,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(name for name in JOBS if load_expected_sql(name))
JOBS_REQUIRING_TRAINING_DATA = {
    "cac_global_explain",
    "cac_model",
    "cac_model_crm",
    "full_refresh",
    "model_evaluation",
    "revenue_model",
    "spend_plan_forecast",
    "spend_scenario_comparison",
}


def submit_selected_jobs(request, spark, data_dir, settings):
    """Run the jobs of the selected tests that use the requesting fixture; return a future per job.

    Each job runs in its own SparkSession. Streaming jobs read one file per micro-batch.
    """

    def run_job(name):
        is_streaming = "options" in inspect.signature(JOBS[name]).parameters
        job_kwargs = (
            {"options": StreamOptions(files_per_batch=1)} if is_streaming else {}
        )
        session = spark.newSession()
        with session_settings(session, settings):
            return JOBS[name](session, data_dir, **job_kwargs).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = {
        test.callspec.params["name"] for test in tests if hasattr(test, "callspec")
    }
    return run_in_threads(run_job, sorted(job_names))


@pytest.fixture(scope="module")
def realistic_results(request, spark, small_tables):
    return submit_selected_jobs(request, spark, small_tables, {})


@pytest.fixture(scope="module")
def plans():
    """Query plans of every DataFrame written, checkpointed or returned in the edge-case runs."""
    return []


@pytest.fixture(scope="module")
def hostile_results(request, spark, odd_tables, plans):
    with recorded_plans() as recorded:
        results = submit_selected_jobs(request, spark, odd_tables, LARGE_DATA_SETTINGS)
    plans += recorded
    return results


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_tables")
    for table, _ in generate_edge_case_rows(seed=0):
        append_raw_file(data_dir, table, [])
    return data_dir


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    return submit_selected_jobs(request, spark, empty_tables, {})


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_realistic_tables(realistic_results, small_tables, name):
    assert_tables_equal(
        realistic_results[name].result(), run_sql(load_expected_sql(name), small_tables)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_skew_handling(
    hostile_results, odd_tables, name
):
    expected = run_sql(load_expected_sql(name), odd_tables)
    assert expected.num_rows > 0
    assert_tables_equal(hostile_results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_handles_empty_tables(empty_results, empty_tables, name):
    if name in JOBS_REQUIRING_TRAINING_DATA:
        with pytest.raises(ValueError, match="Cannot fit"):
            empty_results[name].result()
    elif sql := load_expected_sql(name):
        assert_tables_equal(empty_results[name].result(), run_sql(sql, empty_tables))
    else:
        assert empty_results[name].result().num_rows == 0


@pytest.mark.usefixtures("hostile_results")
def test_plans_avoid_cartesian_joins_and_python_udfs_on_raw_rows(plans):
    # These UDFs are allowed because they only receive matrix tiles or series with one row per date.
    allowed_udfs = "fill_tile|_eliminate|fit_terms|_forecast_month"
    unscalable_pattern = f"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow(?!.*({allowed_udfs}))"
    assert not [plan for plan in plans if re.search(unscalable_pattern, plan)]
