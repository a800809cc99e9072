"""Test that streaming jobs resume correctly, regardless of where they were interrupted."""

import re
from pathlib import Path

import pytest

from funnelmart.jobs import discover_jobs, load_expected_sql
from funnelmart.operators.performance import aggregate_daily_funnel
from funnelmart.sources.raw import CONVERSIONS, TOUCHPOINTS, RawTable, SchemaError
from funnelmart.sources.warehouse import Warehouse
from funnelmart.streaming import conversions, touches
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_tables_equal,
    to_multiset,
    append_raw_file,
    make_df,
    parse_timestamp,
    recorded_plans,
    run_sql,
    stop_at_commit,
)

JOBS = discover_jobs()


@pytest.mark.parametrize(
    ("name", "commit", "after"),
    [
        ("stream_daily_funnel", 1, True),
        ("stream_daily_funnel", 1, False),
        ("stream_conversion_dedup", 1, True),
        ("stream_conversion_dedup", 2, True),
        ("stream_conversion_dedup", 2, False),
        ("stream_pacing_alerts", 1, True),
        ("stream_user_acquisition", 1, True),
        ("stream_customer_status", 1, True),
        ("stream_touch_sessions", 1, True),
        ("stream_touch_sessions", 2, True),
        ("stream_last_touch", 1, True),
    ],
)
def test_mid_batch_crash_does_not_lose_or_duplicate_rows(
    spark, tmp_path, name, commit, after
):
    def append_batch(index):
        for table, rows in generate_edge_case_rows(seed=3):
            is_static = "budget_month" in table.columns
            append_raw_file(
                tmp_path,
                table,
                (rows if index == 0 else []) if is_static else rows[index::3],
            )

    output_dir = tmp_path / "out"
    append_batch(0)
    JOBS[name](spark, tmp_path, output_dir)
    append_batch(1)
    with stop_at_commit(commit, after):
        JOBS[name](spark, tmp_path, output_dir)
    append_batch(2)
    assert_tables_equal(
        JOBS[name](spark, tmp_path, output_dir),
        run_sql(load_expected_sql(name), tmp_path),
    )
    assert not spark.streams.active

    if name == "stream_conversion_dedup":
        null_key_sql = (
            "FROM conversion_raw WHERE conversion_id IS NULL OR conversion_date IS NULL"
        )
        quarantine_df = Warehouse(spark, output_dir).read(conversions.QUARANTINE_TABLE)
        assert_tables_equal(quarantine_df, run_sql(null_key_sql, tmp_path))


def test_late_touchpoint_merges_two_sessions(spark, tmp_path):
    start_ts = parse_timestamp("2025-01-01T09:00")
    end_ts = parse_timestamp("2025-01-01T10:00")
    append_raw_file(
        tmp_path,
        TOUCHPOINTS,
        [(1, "u", start_ts, None, None, "/a"), (2, "u", end_ts, 7, None, "/b")],
    )
    assert touches.stream_touch_sessions(spark, tmp_path, tmp_path / "out").count() == 2

    append_raw_file(
        tmp_path,
        TOUCHPOINTS,
        [(3, "u", "2025-01-01T09:30", 8), (2, "u", end_ts, 7, None, "/b")],
    )
    sessions_df = touches.stream_touch_sessions(spark, tmp_path, tmp_path / "out")
    assert to_multiset(sessions_df) == to_multiset(
        [("u", start_ts, end_ts, 3, None, "/a")]
    )


def test_session_extends_across_month_boundary(spark, tmp_path):
    timestamps = [
        "2025-01-31T23:20",
        "2025-01-31T23:45",
        "2025-02-01T00:15",
        "2025-02-01T00:45",
    ]
    for touchpoint_ids in ([0, 1], [2], [3]):
        append_raw_file(
            tmp_path, TOUCHPOINTS, [(i, "u", timestamps[i]) for i in touchpoint_ids]
        )
        sessions_df = touches.stream_touch_sessions(spark, tmp_path, tmp_path / "out")
    assert to_multiset(sessions_df) == to_multiset(
        [
            (
                "u",
                parse_timestamp(timestamps[0]),
                parse_timestamp(timestamps[3]),
                4,
                None,
                None,
            )
        ]
    )


@pytest.mark.parametrize(
    ("name", "months"),
    [
        ("stream_conversion_dedup", {"06"}),
        ("stream_touch_sessions", {"06"}),
        ("stream_last_touch", {"05", "06", "07"}),
    ],
)
def test_micro_batch_prunes_unrelated_month_partitions(spark, tmp_path, name, months):
    def append_and_run(month_day_pairs):
        dates_by_id = {
            month * day: f"2025-{month:02d}-{day}" for month, day in month_day_pairs
        }
        append_raw_file(
            tmp_path,
            CONVERSIONS.with_load_time,
            [(n, dates_by_id[n], 7, "u") for n in dates_by_id],
        )
        append_raw_file(
            tmp_path,
            TOUCHPOINTS,
            [(n, "u", f"{dates_by_id[n]}T12:00", 7) for n in dates_by_id],
        )
        return JOBS[name](spark, tmp_path, tmp_path / "out")

    append_and_run([(month, 15) for month in (1, 5, 6, 7, 12)])
    with recorded_plans() as plans:
        result_df = append_and_run([(6, 16)])
    partition_filters = " ".join(
        re.findall(r"PartitionFilters: \[(.*?)\]", " ".join(plans))
    )
    assert set(re.findall(r"2025-(\d\d)-01", partition_filters)) == months
    assert_tables_equal(result_df, run_sql(load_expected_sql(name), tmp_path))


def test_stream_accepts_same_column_types_as_batch_job(spark, tmp_path):
    df = make_df(spark, CONVERSIONS, [(1, "2025-01-01", 7, "u", "Closed Won", 12.5)])
    narrowed_columns = {
        "revenue": df.revenue.cast("decimal(9, 2)"),
        "campaign_id": df[2].cast("int"),
    }
    df.withColumns(narrowed_columns).write.parquet(CONVERSIONS.path(tmp_path))
    assert_tables_equal(
        conversions.stream_daily_funnel(spark, tmp_path), aggregate_daily_funnel(df)
    )


def test_late_touchpoint_is_attributed_to_existing_conversion(spark, tmp_path):
    def run_last_touch():
        attribution_df = touches.stream_last_touch(spark, tmp_path, tmp_path / "out")
        return dict(attribution_df.select("conversion_id", "touchpoint_id").collect())

    append_raw_file(
        tmp_path, CONVERSIONS, [(1, "2025-01-31", 7, "u"), (2, "2025-02-01", 7, "u")]
    )
    append_raw_file(tmp_path, TOUCHPOINTS, [])
    assert run_last_touch() == {1: None, 2: None}

    append_raw_file(
        tmp_path,
        TOUCHPOINTS,
        [(5, "u", "2025-01-01T00:00", 7), (6, "u", "2025-01-20T00:00")],
    )
    assert run_last_touch() == {1: 5, 2: None}


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, small_tables, tmp_path
):
    conf_before = spark.conf.getAll
    conversions.stream_daily_funnel(spark, small_tables, tmp_path)
    offset_log = tmp_path / conversions.FUNNEL_TABLE / "stream" / "offsets" / "0"
    assert "RocksDBStateStoreProvider" in offset_log.read_text()
    assert spark.conf.getAll == conf_before


def test_partitioned_source_preserves_partition_column(spark, tmp_path):
    df = make_df(spark, CONVERSIONS, [(1, "2025-01-01", 7), (2, "2025-01-02", 7)])
    df.write.partitionBy("conversion_date").parquet(CONVERSIONS.path(tmp_path))
    assert_tables_equal(
        conversions.stream_daily_funnel(spark, tmp_path), aggregate_daily_funnel(df)
    )


def test_stream_accepts_empty_source_but_rejects_invalid_schema(spark, tmp_path):
    Path(CONVERSIONS.path(tmp_path)).mkdir()
    assert conversions.stream_daily_funnel(spark, tmp_path).collect() == []
    append_raw_file(
        tmp_path, RawTable(CONVERSIONS.name, {"conversion_id": "bigint"}), [(1,)]
    )
    with pytest.raises(SchemaError, match="revenue"):
        conversions.stream_daily_funnel(spark, tmp_path)
