"""Test that rebuilds, refreshes and publishing agree, and refreshes process only affected data."""

import datetime as dt
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from funnelmart import DEFAULT_CONFIG
from funnelmart.jobs import load_expected_sql
from funnelmart.plans import incremental, marts
from funnelmart.plans.refresh import MARTS, mart_publish, scheduled_refresh
from funnelmart.sources import raw
from funnelmart.sources.deliveries import Snapshot
from funnelmart.sources.files import Folder
from funnelmart.sources.publishing import publish
from funnelmart.sources.warehouse import Warehouse
from funnelmart.upkeep.marts import (
    CampaignsMart,
    CohortsMart,
    MixMart,
    PacingMart,
    PerformanceMart,
)
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_tables_equal,
    to_multiset,
    day,
    append_raw_file,
    make_df,
    run_sql,
    stop_at_commit,
)

REPORTS = raw.SPEND_REPORTS.with_load_time
CONVERSIONS = raw.CONVERSIONS.with_load_time


def make_spend_report(
    date, spend=10, channel="Google Ads", loaded="2025-05-31", campaign=1
):
    return date, campaign, channel, None, None, None, spend, None, loaded


def make_won_conversion(conversion_id, date, user_id, loaded="2025-05-31"):
    return conversion_id, date, 1, user_id, "Closed Won", 100, loaded


def make_daily_reports(start_date, num_days):
    return [
        make_spend_report(day(start_date) + dt.timedelta(offset), spend=offset)
        for offset in range(num_days)
    ]


def rewrite(raw_dir, table, rows):
    pq.write_table(
        make_arrow_table(table.columns, rows),
        Path(table.path(raw_dir)) / "part-000.parquet",
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "out")


def assert_matches_full_rebuild(read_table, raw_dir):
    for name, mart in MARTS.items():
        assert_tables_equal(
            read_table(name), run_sql(load_expected_sql(mart.job), raw_dir)
        )


def test_scheduled_refresh_recovers_and_applies_budget_and_channel_changes(
    spark, tmp_path, warehouse
):
    def refresh_and_get_changed_marts():
        folders_before = {name: warehouse.folders(name) for name in MARTS}
        scheduled_refresh(spark, tmp_path, warehouse.root)
        assert_matches_full_rebuild(warehouse.read, tmp_path)
        return {
            name for name in MARTS if warehouse.folders(name) != folders_before[name]
        }

    late_report = make_spend_report("2025-05-02", loaded="2025-06-01")
    append_raw_file(
        tmp_path, REPORTS, [*make_daily_reports("2025-05-01", 9), late_report]
    )
    append_raw_file(tmp_path, CONVERSIONS, [make_won_conversion(1, "2025-05-02", "u")])
    append_raw_file(tmp_path, raw.BUDGETS, [("2025-05-01", 1, None, 90)])
    with stop_at_commit(9):
        scheduled_refresh(spark, tmp_path, warehouse.root)
    runs_df = scheduled_refresh(spark, tmp_path, warehouse.root)
    assert_tables_equal(
        runs_df, run_sql(load_expected_sql("scheduled_refresh"), tmp_path)
    )
    assert refresh_and_get_changed_marts() == set()

    rewrite(tmp_path, raw.BUDGETS, [])
    assert refresh_and_get_changed_marts() == {PacingMart.name}

    append_raw_file(
        tmp_path,
        REPORTS,
        [make_spend_report(None, channel="Webinars", loaded="2024-01-01")],
    )
    assert CohortsMart.name in refresh_and_get_changed_marts()

    for _ in range(2):
        totals_df = mart_publish(
            spark, tmp_path, warehouse.root, reporting_dir=tmp_path / "reports"
        )
    assert_tables_equal(totals_df, run_sql(load_expected_sql("mart_publish"), tmp_path))
    assert_matches_full_rebuild(
        lambda name: pq.read_table(tmp_path / "reports" / name), tmp_path
    )


def test_incremental_refresh_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, warehouse
):
    def refresh_and_get_versions():
        incremental.performance_incremental_refresh(spark, tmp_path, warehouse.root)
        incremental.pacing_incremental_refresh(spark, tmp_path, warehouse.root)
        incremental.refresh_mix(warehouse)
        mart_names = PerformanceMart.name, PacingMart.name
        return {name: warehouse.partition_versions(name) for name in mart_names}

    def month_partitions(*months):
        return {f"2025-{month:02d}-01" for month in months}

    append_raw_file(tmp_path, REPORTS, make_daily_reports("2025-01-01", 151))
    append_raw_file(tmp_path, CONVERSIONS, [make_won_conversion(1, "2025-02-10", "u")])
    append_raw_file(tmp_path, raw.BUDGETS, [])
    versions_before = refresh_and_get_versions()
    append_raw_file(
        tmp_path,
        REPORTS,
        [make_spend_report("2025-02-10"), make_spend_report("2025-07-01", campaign=2)],
    )
    with (
        patch.object(
            Warehouse, "read", autospec=True, side_effect=Warehouse.read
        ) as warehouse_read_spy,
        patch.object(
            Snapshot, "_read", autospec=True, side_effect=Snapshot._read
        ) as raw_read_spy,
    ):
        versions_after = refresh_and_get_versions()

    for name, versions in versions_after.items():
        assert {
            m for m in versions if versions[m] != versions_before[name].get(m)
        } == month_partitions(2, 7)
    reads = [
        call.args[1:]
        for call in warehouse_read_spy.call_args_list
        if call.args[-1] != call.args[1]
    ]
    # The rolling average needs the months adjacent to the updated month; the mix table does not.
    assert [read for read in reads if read[0] in versions_after and read[1]] == [
        (PerformanceMart.name, month_partitions(1, 2, 3, 7)),
        (PacingMart.name, month_partitions(2, 7)),
        (PerformanceMart.name, month_partitions(2, 7)),
    ]
    files_read = {
        Path(file).name for call in raw_read_spy.call_args_list for file in call.args[1]
    }
    assert files_read == {"part-001.parquet"}
    for name in (*versions_after, MixMart.name):
        assert_tables_equal(
            warehouse.read(name), run_sql(load_expected_sql(MARTS[name].job), tmp_path)
        )


def test_modified_file_or_config_triggers_full_rebuild(spark, tmp_path, warehouse):
    def refresh_campaigns(config=DEFAULT_CONFIG):
        snapshot = Snapshot.take(spark, tmp_path, raw.SPEND_REPORTS)
        return to_multiset(
            CampaignsMart(warehouse, config, snapshot).refresh().drop("source_medium")
        )

    append_raw_file(tmp_path, REPORTS, [make_spend_report(None, channel="Webinars")])
    assert refresh_campaigns() == to_multiset([(1, "Webinars", "Paid")])
    rewrite(tmp_path, REPORTS, [make_spend_report(None, channel="Email")])
    assert refresh_campaigns() == to_multiset([(1, "Email", "Zero-Cost")])
    assert refresh_campaigns(
        replace(DEFAULT_CONFIG, zero_cost_channels=("x",))
    ) == to_multiset([(1, "Email", "Paid")])


def test_reads_partitioned_raw_files_with_special_characters_in_path(spark, tmp_path):
    df = make_df(
        spark,
        REPORTS,
        [
            make_spend_report(None, channel="A [b] {c}, 5%"),
            make_spend_report(None, campaign=2),
        ],
    )
    df.write.partitionBy("channel").parquet(REPORTS.path(tmp_path))
    assert to_multiset(
        marts.dim_campaigns(spark, tmp_path).select("channel")
    ) == to_multiset(df[["channel"]])


@pytest.mark.parametrize("renames", [0, 1])
def test_interrupted_publish_never_mixes_old_and_new_rows(spark, tmp_path, renames):
    allowed_renames = iter([Folder.rename] * renames)

    def rename_or_crash(*args):
        if (real_rename := next(allowed_renames, None)) is None:
            raise SimulatedCrash
        real_rename(*args)

    publish(spark.range(3), tmp_path, "ids")
    with patch.object(Folder, "rename", rename_or_crash), pytest.raises(SimulatedCrash):
        publish(spark.range(5, 7), tmp_path, "ids")
    published_ids = [
        n for file in tmp_path.glob("ids/*.parquet") for n in pq.read_table(file)["id"]
    ]
    assert sorted(value.as_py() for value in published_ids) == (
        [] if renames else [0, 1, 2]
    )
    assert to_multiset(publish(spark.range(5, 7), tmp_path, "ids")) == to_multiset(
        [(5,), (6,)]
    )
