"""End-to-end CLI tests, from raw tables to stored results."""

import json

import pyarrow.parquet as pq
import pytest

from funnelmart import cli
from funnelmart.config import MarketingConfig
from funnelmart.jobs import discover_jobs, load_expected_sql
from funnelmart.plans.refresh import MARTS
from funnelmart.sources.raw import SPEND_REPORTS
from funnelmart.sources.warehouse import Warehouse
from tests.support import assert_tables_equal, append_raw_file, run_sql


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_builds_and_publishes_marts_from_raw_tables(
    spark, odd_tables, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path)]
    io_args = ["--input", odd_tables, *output_args]
    cli.main(["run", "full_refresh", *io_args, "--run-id", "first", "--show", "7"])
    assert "revenue_model" in capsys.readouterr().out
    cli.main(["run", "budget_month_close", *io_args])
    stored_df = Warehouse(spark, tmp_path).read("budget_month_close")
    assert_tables_equal(
        stored_df, run_sql(load_expected_sql("budget_month_close"), odd_tables)
    )

    cli.main(["compact", "fct_marketing_performance", *output_args])
    cli.main(["refresh-mix", *output_args])
    cli.main(["run", "mart_publish", *io_args])
    cli.main(["locate", *output_args])
    paths = dict(line.split(": ") for line in capsys.readouterr().out.splitlines())
    for name, mart in MARTS.items():
        assert_tables_equal(
            pq.read_table(paths[name]), run_sql(load_expected_sql(mart.job), odd_tables)
        )


def test_rejects_option_not_supported_by_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "dim_campaigns", "--input", "in", "--output", "out", "--seed", "1"]
        )
    assert "dim_campaigns does not take seed" in capsys.readouterr().err


def test_config_file_overrides_defaults(spark, tmp_path):
    overrides = {
        "zero_cost_channels": ["Podcast"],
        "paid_band": {"upper": 1.5},
        "mix_channels": [{"suffix": "podcast", "label": "Podcast"}],
    }
    (tmp_path / "config.json").write_text(json.dumps(overrides))
    append_raw_file(
        tmp_path,
        SPEND_REPORTS,
        [{"date": "2025-01-01", "channel": "Podcast", "sessions": 8}],
    )
    io_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    cli.main(
        ["run", "free_channel_adstock", *io_args, "--config", f"{tmp_path}/config.json"]
    )
    stored_df = Warehouse(spark, tmp_path / "out").read("free_channel_adstock")
    assert stored_df.first().adstock_sessions_podcast == 8
    assert MarketingConfig.from_json(json.dumps(overrides)).paid_band == (0.85, 1.5)
