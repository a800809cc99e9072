"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from funnelmart.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, session_settings


def stored_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to expose date arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def small_tables():
    return stored_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return stored_tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return stored_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)
