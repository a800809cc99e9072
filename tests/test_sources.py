"""Test input schema validation and atomic warehouse writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, isnull, lit, raise_error

from funnelmart.operators.staging import stage_conversions
from funnelmart.plans import dashboards, incremental, marts
from funnelmart.session import CHECKPOINT_DIR_CONF, get_shared_dir
from funnelmart.sources.raw import (
    BUDGETS,
    CONVERSIONS,
    LOGINS,
    SPEND_REPORTS,
    SchemaError,
)
from funnelmart.sources.warehouse import COMPACTION_THRESHOLD, Warehouse
from funnelmart.upkeep.marts import PacingMart
from tests.support import (
    run_in_threads,
    to_multiset,
    day,
    append_raw_file,
    make_df,
    session_settings,
    stop_at_commit,
)

KEY_VALUE_SCHEMA = "key bigint, value string"
CONVERSIONS_STRING_SCHEMA = ", ".join(
    f"{column} string" for column in CONVERSIONS.columns
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def test_conform_reports_missing_and_mistyped_columns(spark):
    with pytest.raises(
        SchemaError, match="product_logins_raw lacks the required columns login_at"
    ):
        LOGINS.conform(make_df(spark, "user_id string", []))
    with pytest.raises(SchemaError, match="user_id is bigint, not string"):
        LOGINS.conform(make_df(spark, "user_id bigint, login_at timestamp_ntz", []))


def test_conform_widens_types_and_drops_extra_columns(spark):
    raw_df = spark.sql(
        "SELECT 'x' AS note, DATE '2025-01-01' AS budget_month, 7 AS campaign_id, NULL AS channel, "
        "12.34 AS monthly_allocated_budget"
    )
    conformed_df = BUDGETS.conform(raw_df)
    assert dict(conformed_df.dtypes) == BUDGETS.columns
    assert to_multiset(conformed_df) == to_multiset(
        [(day("2025-01-01"), 7, None, 12.34)]
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("either_ansi_mode")
def test_staging_casts_strictly(spark):
    valid_df = make_df(
        spark, CONVERSIONS_STRING_SCHEMA, [("1", "2025-01-01", None, "u", "MQL", None)]
    )
    assert stage_conversions(valid_df).first() == (
        1,
        day("2025-01-01"),
        None,
        "u",
        "MQL",
        0,
        False,
        1,
    )
    for invalid_row in [
        ("one", "2025-01-01"),
        ("1", "2025-01-01", "2", "u", "MQL", "much"),
    ]:
        with pytest.raises(PySparkException, match="Cannot read"):
            stage_conversions(
                make_df(spark, CONVERSIONS_STRING_SCHEMA, [invalid_row])
            ).collect()
    with pytest.raises(SchemaError, match="revenue"):
        stage_conversions(valid_df.drop("revenue"))


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("conversion_id", "7.9d"),
        ("campaign_id", "7.9"),
        ("revenue", "'NaN'"),
        ("revenue", "double('-inf')"),
    ],
)
def test_staging_rejects_fractional_ids_and_non_finite_revenue(spark, column, value):
    valid_df = make_df(spark, CONVERSIONS, [(7, "2025-01-01")]).withColumn(
        "campaign_id", lit(7.0)
    )
    assert stage_conversions(valid_df).first().campaign_id == 7
    with pytest.raises(PySparkException, match=f"Cannot read {column}"):
        stage_conversions(valid_df.withColumn(column, expr(value))).collect()


def test_shared_dir_is_resolved_from_session_config(spark):
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_CONF: "hdfs:///scratch"}, sparkContext=yarn_context
    )
    assert get_shared_dir(stub_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=yarn_context))
    assert Warehouse(spark).root.startswith(get_shared_dir(spark))


def test_replace_overwrites_table_without_affecting_existing_readers(spark, warehouse):
    old_df = warehouse.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    old_folders = warehouse.folders("pairs")
    warehouse.replace("pairs", old_df.select(col("key") + 1), {"run": "second"})
    assert to_multiset(warehouse.read("pairs")) == to_multiset([(2,)])
    assert to_multiset(old_df) == to_multiset([(1, "old")])
    assert warehouse.bookmark("pairs") == {"run": "second"}
    assert warehouse.superseded_folders("pairs") == old_folders


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, warehouse):
    old_df = warehouse.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with pytest.raises(PySparkException, match="broken"):
        warehouse.replace(
            "pairs", old_df.withColumn("value", raise_error("broken").cast("string"))
        )
    with stop_at_commit(1):
        warehouse.merge(
            "pairs", make_df(spark, KEY_VALUE_SCHEMA, [(1, "new")]), ["key"]
        )
    assert to_multiset(warehouse.read("pairs")) == to_multiset([(1, "old")])


def test_merge_upserts_and_deletes_by_key(spark, warehouse):
    initial_rows = [(1, "a"), (1, "b"), (2, "kept"), (3, "doomed"), (None, "old")]
    warehouse.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, initial_rows))
    changes_df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, "c"), (3, None), (4, "d"), (4, "d"), (None, "new")],
    )
    warehouse.merge("pairs", changes_df, ["key"], delete_when=isnull("value"))
    expected = [(1, "c"), (2, "kept"), (4, "d"), (4, "d"), (None, "new")]
    assert to_multiset(warehouse.read("pairs")) == to_multiset(expected)
    with pytest.raises(ValueError, match="merged by"):
        warehouse.merge("pairs", changes_df, ["value"])
    with pytest.raises(ValueError, match="merge into it"):
        warehouse.append("pairs", changes_df)


def test_merge_deltas_are_compacted_without_rewriting_base(spark, warehouse):
    expected = {key: f"stored {key}" for key in range(5000)}
    warehouse.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, expected.items()))
    [base_folder] = warehouse.folders("pairs")
    for step in range(COMPACTION_THRESHOLD + 2):
        changes = {step % 3: f"step {step}", 19 - step: None}
        expected |= changes
        changes_df = make_df(spark, KEY_VALUE_SCHEMA, changes.items())
        warehouse.merge(
            "pairs",
            changes_df,
            ["key"],
            delete_when=isnull("value"),
            bookmark={"n": step},
        )
    expected_rows = to_multiset(
        (key, value) for key, value in expected.items() if value
    )
    assert to_multiset(warehouse.read("pairs")) == expected_rows
    assert (
        base_folder in warehouse.folders("pairs")
        and len(warehouse.folders("pairs")) == 4
    )

    warehouse.compact("pairs")
    assert to_multiset(spark.read.parquet(*warehouse.folders("pairs"))) == expected_rows
    assert warehouse.bookmark("pairs") == {"n": COMPACTION_THRESHOLD + 1}


def test_compaction_bounds_folder_count_over_many_batches(spark, warehouse):
    def measure_max_folder_count(table_name):
        folder_counts = []
        for batch_id in range(50):
            batch_df = spark.range(
                100 * batch_id, 100 * batch_id + 100, numPartitions=1
            )
            if table_name == "merged":
                warehouse.merge(table_name, batch_df, ["id"])
            else:
                warehouse.append(table_name, batch_df)
            folder_counts.append(len(warehouse.folders(table_name)))
        return max(folder_counts)

    for table_name, future in run_in_threads(
        measure_max_folder_count, ["merged", "appended"]
    ).items():
        assert future.result() <= 2 * COMPACTION_THRESHOLD
        assert to_multiset(warehouse.read(table_name)) == to_multiset(spark.range(5000))
        assert spark.read.parquet(warehouse.folders(table_name)[0]).count() > 1500


def test_only_changed_partitions_are_rewritten(spark, warehouse):
    initial_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (11, "c"), (21, "d")]
    )
    warehouse.replace("pairs", initial_df, partition_by="string(key div 10)")
    updated_folder, unchanged_folder, deleted_folder = warehouse.folders("pairs")
    changes_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "new"), (21, None)])
    warehouse.rewrite_partitions(
        "pairs", changes_df, ["key"], delete_when=isnull("value")
    )
    assert to_multiset(warehouse.read("pairs")) == to_multiset(
        [(1, "new"), (2, "b"), (11, "c")]
    )
    assert to_multiset(warehouse.read("pairs", {"1", "2"})) == to_multiset([(11, "c")])
    assert unchanged_folder in warehouse.folders("pairs")
    assert warehouse.superseded_folders("pairs") == [updated_folder, deleted_folder]


def test_merge_preserves_appended_rows_with_other_keys(spark, warehouse):
    for value in "ab":
        warehouse.append("pairs", make_df(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    warehouse.merge("pairs", make_df(spark, KEY_VALUE_SCHEMA, [(2, "c")]), ["key"])
    assert to_multiset(warehouse.read("pairs")) == to_multiset(
        [(1, "a"), (1, "b"), (2, "c")]
    )


def test_read_raises_on_unknown_table(warehouse):
    with pytest.raises(FileNotFoundError, match="no table named nothing"):
        warehouse.read("nothing")


@pytest.mark.parametrize(
    "job", [marts.budget_pacing, incremental.budget_change_refresh]
)
@pytest.mark.parametrize("reports", [[], [("2025-01-05", 1, "Events")]])
def test_pacing_jobs_fail_on_duplicate_monthly_budgets(
    spark, tmp_path, warehouse, job, reports
):
    append_raw_file(tmp_path, SPEND_REPORTS, reports)
    append_raw_file(
        tmp_path, BUDGETS, [("2025-02-01", 7, None, 10), ("2025-02-01", 7, None, 20)]
    )
    with pytest.raises(
        Exception, match="Campaign 7 has more than one budget for 2025-02-01"
    ):
        job(spark, tmp_path, warehouse.root)
    assert not warehouse.exists(PacingMart.name)


@pytest.mark.usefixtures("as_if_large")
def test_export_preserves_row_order_across_files_sorted_by_name(
    spark, odd_tables, warehouse
):
    report_df = dashboards.performance_report_export(spark, odd_tables, warehouse.root)
    [folder] = warehouse.folders(dashboards.EXPORT_TABLE)
    files = sorted(Path(folder).glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, report_df.count() + 1))
