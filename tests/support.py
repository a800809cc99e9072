"""Helpers for building small tables and comparing results."""

import datetime as dt
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic import dataframe as classic

from funnelmart.jobs import load_expected_sql
from funnelmart.operators.skew import MIN_HOT_ROWS_CONF
from funnelmart.sources.files import Folder
from funnelmart.sources.raw import RawTable

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {"date": dt.date.fromisoformat, "timestamp_ntz": dt.datetime.fromisoformat}

# Force the large-data code paths (shuffle joins and hot-key splitting) on small tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_HOT_ROWS_CONF: "5",
}

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[tuple | dict]
) -> pa.Table:
    """Build a typed Arrow table. Dates may be ISO strings, and omitted values become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]

    def build_column(name: str, dtype: str) -> pa.Array:
        parse = _PARSERS.get(dtype, str)
        values = (record.get(name) for record in records)
        return pa.array(
            [parse(v) if isinstance(v, str) else v for v in values], _ARROW_TYPES[dtype]
        )

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in columns.items()}
    )


def make_df(
    spark: SparkSession, table_or_ddl: RawTable | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame with a raw table's schema or a DDL schema like "id bigint, name string"."""
    is_ddl = isinstance(table_or_ddl, str)
    columns = (
        dict(map(str.split, table_or_ddl.split(",")))
        if is_ddl
        else table_or_ddl.columns
    )
    schema = table_or_ddl if is_ddl else table_or_ddl.schema
    return spark.createDataFrame(make_arrow_table(columns, rows), schema)


def append_raw_file(
    folder: Path, table: RawTable, rows: pa.Table | Iterable[tuple | dict]
) -> None:
    """Append the rows to a raw table as a new Parquet file."""
    table_dir = Path(table.path(folder))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table.columns, rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles must match to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    fields = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        fields[0] == fields[1]
    ), f"columns differ: {set(fields[0]) ^ set(fields[1]) or fields}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    double_cols = [name for name, dtype in fields[0] if dtype == pa.float64()]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in double_cols:
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            is_equal = np.isclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-7, equal_nan=True
            )
            is_equal &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            is_equal = np.array([left == right for left, right in pairs], dtype=bool)
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as {actual.take(mismatches[:1]).to_pylist()} "
            f"instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def compute_expected_pdf(job_name: str, folder: Path | str) -> pd.DataFrame:
    """Run a job's reference SQL and return a pandas DataFrame as input for brute-force checks."""
    return run_sql(load_expected_sql(job_name), folder).to_pandas()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_threads(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Call ``func`` for each name in a thread pool and return the futures by name.

    Small jobs spend most of their time in query planning, so several run concurrently.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, checkpointed or collected as Arrow."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            plans.append(df._jdf.queryExecution().simpleString())
            return action(df)

        return wrapper

    with patch.multiple(
        classic.DataFrame,
        write=property(with_plan_capture(classic.DataFrame.write.fget)),
        checkpoint=with_plan_capture(classic.DataFrame.checkpoint),
        toArrow=with_plan_capture(classic.DataFrame.toArrow),
    ):
        yield plans


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Crash the enclosed job just before, or just after, warehouse commit ``number`` (1-based)."""
    original_commit = Folder.create_text
    commit_counter = count(1)

    def crashing_commit(folder: Folder, name: str, text: str) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_commit(folder, name, text)
        if should_crash:
            raise SimulatedCrash("simulated stop")

    with patch.object(Folder, "create_text", crashing_commit):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="simulated stop"
        ):
            yield
