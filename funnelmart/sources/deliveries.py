"""Detect which rows of a raw table have not yet been ingested into a warehouse table.

New data is tracked by file rather than by load time, so a row is picked up regardless of when it
arrives or what timestamp it has.
"""

import datetime as dt
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from funnelmart.functions.dates import timestamp_ntz_literal
from funnelmart.sources.raw import RawTable


@dataclass(frozen=True)
class Snapshot:
    """A raw table pinned to a set of ``files``, each mapped to its size and modification time.

    Setting ``loaded_before`` gives a point-in-time view of the rows loaded before that cutoff.
    """

    table: RawTable
    path: str
    stored: DataFrame
    files: Mapping[str, str]
    loaded_before: dt.datetime | None = None

    @classmethod
    def take(cls, spark: SparkSession, input_dir: str, table: RawTable) -> "Snapshot":
        """Validate the table's schema and snapshot its current files. Later files are excluded."""
        raw_df = table.scan(spark, input_dir)
        path = table.path(input_dir)
        table.conform(raw_df)
        files_df = spark.read.load(path, "binaryFile")
        metadata_df = files_df.selectExpr(
            "path", "length || '@' || unix_millis(modificationTime)"
        )
        return cls(table, path, raw_df, dict(metadata_df.collect()))

    def before(self, cutoff: dt.datetime) -> "Snapshot":
        """Return a snapshot of the same files, limited to rows loaded before ``cutoff``."""
        return replace(self, loaded_before=cutoff)

    @property
    def mark(self) -> dict:
        """The serializable state to store in a bookmark, which ``recall`` can restore."""
        cutoff = self.loaded_before and self.loaded_before.isoformat()
        return {"files": dict(self.files), "loaded_before": cutoff}

    def recall(self, state: Mapping) -> "Snapshot":
        """Restore a snapshot of the same table from the state saved by ``mark``."""
        cutoff = state["loaded_before"] and dt.datetime.fromisoformat(
            state["loaded_before"]
        )
        return replace(self, files=state["files"], loaded_before=cutoff)

    def predates(self, other: "Snapshot") -> bool:
        """Return whether this snapshot has an earlier load-time cutoff than ``other``."""
        return (self.loaded_before or dt.datetime.max) < (
            other.loaded_before or dt.datetime.max
        )

    def extends(self, previous: "Snapshot") -> bool:
        """Return whether changes since ``previous`` are append-only: no file edited or removed."""
        return previous.files.items() <= self.files.items() and not self.predates(
            previous
        )

    def rows(self) -> DataFrame:
        """Read all rows in the snapshot."""
        return self._read(self.files, self._is_loaded())

    def rows_since(self, previous: "Snapshot") -> DataFrame:
        """Read the rows added since ``previous``, which this snapshot must extend."""
        df = self._read(self.files.keys() - previous.files.keys(), self._is_loaded())
        if previous.predates(self):
            df = df.union(
                self._read(previous.files, self._is_loaded() & ~previous._is_loaded())
            )
        return df

    def _is_loaded(self) -> Column:
        if self.loaded_before is None:
            return lit(True)
        self.table.with_load_time.conform(self.stored)
        return isnotnull("loaded_at") & (
            col("loaded_at") < timestamp_ntz_literal(self.loaded_before)
        )

    def _read(self, files: Iterable[str], condition: Column) -> DataFrame:
        # Spark treats paths as glob patterns, so escape special characters.
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in sorted(files)]
        if not paths:
            return self.table.conform(self.stored.limit(0))
        reader = self.stored.sparkSession.read.schema(self.stored.schema)
        if f"/{self.table.name}.parquet/" in paths[0]:
            reader = reader.option("basePath", self.path)
        return self.table.conform(reader.parquet(*paths).filter(condition))
