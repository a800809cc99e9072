"""Named Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new data, so a failure in between loses
both versions. Here each write goes to a new directory and becomes visible only once a small commit
file references it:

    <root>/<table>/data/write=<id>/[part=<partition>/]part-*.parquet
    <root>/<table>/commits/<number>.json

Files are never deleted; ``superseded_folders`` lists the directories that are safe to clean up.
Each table supports only one writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from funnelmart.operators.joins import anti_join
from funnelmart.session import new_scratch_path
from funnelmart.sources.files import Folder

log = logging.getLogger(__name__)

Bookmark = Mapping[str, Any]
# Maps each write directory, oldest first, to its active partitions.
_Writes = Mapping[str, Sequence[str]]

# Compact this many similarly sized directories, so their count grows logarithmically with the rows.
COMPACTION_THRESHOLD = 4
_DELETED_COLUMN = "_deleted"
_WRITE, _PARTITION = "write", "part"


def month_partition_expr(column: str) -> str:
    """Return a ``partition_by`` expression for the column's month start, or "none" for null."""
    return f"coalesce(string(trunc(date({column}), 'month')), 'none')"


@dataclass(frozen=True)
class _Commit:
    """A table version: its ``base`` directories, and ``changes`` that replace rows by ``keys``."""

    schema: dict
    partition_by: str | None = None
    base: _Writes = field(default_factory=dict)
    changes: _Writes = field(default_factory=dict)
    keys: Sequence[str] = ()
    bookmark: Bookmark | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()

    @property
    def change_columns(self) -> StructType:
        return self.columns.add(_DELETED_COLUMN, "boolean")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(_DELETED_COLUMN).eqNullSafe(True)).drop(_DELETED_COLUMN)


def _split_writes(writes: _Writes, split_index: int) -> tuple[dict, dict]:
    items = list(writes.items())
    return dict(items[:split_index]), dict(items[split_index:])


@dataclass(frozen=True)
class _DataFolder:
    """Reads and writes one table's data directories, optionally pruning reads to ``partitions``."""

    spark: SparkSession
    path: str
    commit: _Commit
    partitions: Collection[str] | None = None

    def paths(self, writes: _Writes) -> list[str]:
        if not self.commit.partition_by:
            return [f"{self.path}/{folder}" for folder in writes]
        return [
            f"{self.path}/{folder}/{_PARTITION}={partition}"
            for folder, partitions in writes.items()
            for partition in partitions
            if self.partitions is None or partition in self.partitions
        ]

    def scan(self, writes: _Writes, schema: StructType) -> DataFrame:
        if not (paths := self.paths(writes)):
            return self.spark.createDataFrame([], schema).limit(0)
        if not self.commit.partition_by or self.partitions is None:
            return self.spark.read.schema(schema).parquet(*paths)
        read_schema = (
            StructType([*schema]).add(_WRITE, "string").add(_PARTITION, "string")
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.filter(col(_PARTITION).isin(*self.partitions)).drop(
            _WRITE, _PARTITION
        )

    def rows(self) -> DataFrame:
        commit = self.commit
        base_df = self.scan(commit.base, commit.columns)
        if not self.paths(commit.changes):
            return base_df
        unchanged_df = anti_join(
            base_df, self.scan(commit.changes, commit.columns), commit.keys
        )
        return unchanged_df.unionByName(
            _drop_tombstones(self.net_changes(commit.changes))
        )

    def net_changes(self, changes: _Writes) -> DataFrame:
        """Return each key's rows from the latest write that changed it, including tombstones."""
        schema = self.commit.change_columns
        keys = self.commit.keys
        change_dfs = [
            self.scan({folder: changes[folder]}, schema) for folder in changes
        ]
        latest_dfs = (
            anti_join(
                df, self.scan(_split_writes(changes, split_index)[1], schema), keys
            )
            for split_index, df in enumerate(change_dfs[:-1], 1)
        )
        return reduce(DataFrame.unionByName, latest_dfs, change_dfs[-1])

    def write(self, df: DataFrame) -> dict[str, list[str]]:
        folder = f"{_WRITE}=w{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        if not self.commit.partition_by:
            df.write.parquet(path)
            return {folder: []}
        output_df = df.withColumn(_PARTITION, expr(self.commit.partition_by))
        output_df.hint("rebalance", _PARTITION).write.partitionBy(_PARTITION).parquet(
            path
        )
        partitions = self.partitions_in(folder)
        return {folder: partitions} if partitions else {}

    def partitions_in(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        prefix = f"{_PARTITION}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def sizes(self, writes: _Writes) -> list[int]:
        return [Folder(self.spark, f"{self.path}/{folder}").size() for folder in writes]

    def combined(
        self, writes: _Writes, read_fn: Callable[[_Writes], DataFrame]
    ) -> _Writes:
        """Run size-tiered compaction, merging the newest writes while enough are of similar size."""
        while len(writes) >= COMPACTION_THRESHOLD:
            sizes = self.sizes(writes)
            split_index = len(writes) - 1
            while split_index > 0 and sizes[split_index - 1] <= 2 * max(
                sizes[split_index:]
            ):
                split_index -= 1
            if len(writes) - split_index < COMPACTION_THRESHOLD:
                break
            retained, to_compact = _split_writes(writes, split_index)
            writes = retained | self.write(read_fn(to_compact))
        return writes


class Warehouse:
    """Manages the tables under ``root``, or under a new scratch directory if no root is given.

    Each write can include a bookmark, such as a batch ID, that is committed atomically with its
    rows. A restarted job reads the bookmark to determine what it has already applied.

    A table can be partitioned by a SQL expression, such as ``month_partition_expr``, that yields
    low-cardinality, path-safe, non-null strings. Readers can then select the partitions they need.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits(name).has_file("1.json")

    def bookmark(self, name: str) -> Bookmark:
        """Return the bookmark of the table's latest commit, or an empty dict if there is none."""
        return (self._open(name).commit.bookmark if self.exists(name) else None) or {}

    def folders(self, name: str) -> list[str]:
        """Return the directories that contain the table's current Parquet files."""
        data = self._open(name)
        return data.paths({**data.commit.base, **data.commit.changes})

    def partition_versions(self, name: str) -> dict[str, list[str]]:
        """Return a version token for each partition that changes whenever it is written to."""
        commit, versions = self._open(name).commit, {}
        for folder, partitions in {**commit.base, **commit.changes}.items():
            for partition in partitions:
                versions.setdefault(partition, []).append(folder)
        return versions

    def superseded_folders(self, name: str) -> list[str]:
        """List directories of old versions and uncommitted writes. Call while no job is writing."""
        data = self._open(name)
        in_use = {*data.commit.base, *data.commit.changes}
        unused = set(Folder(self.spark, data.path).names()) - in_use
        written_paths = data.paths(
            {folder: data.partitions_in(folder) for folder in in_use}
        )
        replaced_paths = set(written_paths) - set(self.folders(name))
        return sorted(replaced_paths | {f"{data.path}/{folder}" for folder in unused})

    def partitions_of(self, name: str, df: DataFrame) -> set[str]:
        """Return the table partitions that the rows of ``df`` belong to."""
        partition_expr = expr(self._open(name).commit.partition_by)
        return {value for (value,) in df.select(partition_expr).distinct().collect()}

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return replace(self._open(name), partitions=partitions).rows()

    def create_if_missing(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(name):
            self._commit(name, _Commit(schema.jsonValue(), partition_by))

    def replace(
        self,
        name: str,
        df: DataFrame,
        bookmark: Bookmark | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        data = self._data(name, _Commit(df.schema.jsonValue(), partition_by))
        self._commit(name, data.commit, base=data.write(df), bookmark=bookmark)
        return self.read(name)

    def compact(self, name: str) -> None:
        """Rewrite the table as a single base write with all changes applied, to speed up reads."""
        data = self._open(name)
        self._commit(name, data.commit, base=data.write(data.rows()), changes={})

    def append(
        self, name: str, df: DataFrame, bookmark: Bookmark | None = None
    ) -> None:
        """Append rows to an append-only table."""
        data = self._open_or_new(name, df)
        if data.commit.changes:
            raise ValueError(f"{name} has merged changes; merge into it instead")
        schema = data.commit.columns
        base = {**data.commit.base, **data.write(df.to(schema))}
        base = data.combined(base, lambda writes: data.scan(writes, schema))
        self._commit(name, data.commit, base=base, bookmark=bookmark)

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        *,
        delete_when: Column | bool = False,
        bookmark: Bookmark | None = None,
    ) -> None:
        """Upsert ``changes_df`` by ``keys`` using merge-on-read, writing only the changes.

        All existing rows of a matched key are replaced, and key matching is null-safe. A row that
        satisfies ``delete_when`` is a tombstone: it deletes its key's rows and is never returned.
        Changes are applied at read time until they outgrow the base and are compacted into it.
        """
        data = self._open_or_new(name, changes_df)
        commit = data.commit
        if commit.changes and commit.keys != list(keys):
            raise ValueError(f"{name} is merged by {commit.keys}, not by {list(keys)}")
        flagged_df = changes_df.withColumn(_DELETED_COLUMN, lit(delete_when)).to(
            commit.change_columns
        )
        if not commit.base:
            self._commit(
                name,
                commit,
                base=data.write(_drop_tombstones(flagged_df)),
                bookmark=bookmark,
            )
            return
        base = commit.base
        pending = {**commit.changes, **data.write(flagged_df)}
        data = self._data(name, replace(commit, changes=pending, keys=keys))
        if len(pending) >= COMPACTION_THRESHOLD and sum(data.sizes(pending)) > sum(
            data.sizes(base)
        ):
            base, pending = data.write(data.rows()), {}
        pending = data.combined(pending, data.net_changes)
        self._commit(name, data.commit, base=base, changes=pending, bookmark=bookmark)

    def rewrite_partitions(
        self,
        name: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        *,
        delete_when: Column | bool = False,
        bookmark: Bookmark | None = None,
    ) -> None:
        """Upsert like ``merge``, but rewrite affected partitions so that reads stay plain scans.

        The keys must determine the partition. ``changes_df`` is evaluated three times, so it
        should be materialized first.
        """
        affected_partitions = self.partitions_of(name, changes_df)
        data = replace(self._open(name), partitions=affected_partitions)
        if data.commit.changes:
            raise ValueError(f"{name} has merged changes; merge into it instead")
        upserts_df = _drop_tombstones(
            changes_df.withColumn(_DELETED_COLUMN, lit(delete_when))
        )
        df = anti_join(data.rows(), changes_df, keys).unionByName(
            upserts_df.to(data.commit.columns)
        )
        retained = {
            folder: remaining
            for folder, partitions in data.commit.base.items()
            if (remaining := sorted(set(partitions) - affected_partitions))
        }
        self._commit(
            name, data.commit, base=retained | data.write(df), bookmark=bookmark
        )

    def _data(self, name: str, commit: _Commit) -> _DataFolder:
        return _DataFolder(self.spark, f"{self.root}/{name}/data", commit)

    def _commits(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}/commits")

    def _commit_count(self, name: str) -> int:
        """Count commits by exponential search. Versions have no gaps, so no listing is needed."""
        commits, upper_bound = self._commits(name), 1
        while commits.has_file(f"{upper_bound}.json"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not commits.has_file(f"{n}.json")
        )

    def _commit(self, name: str, commit: _Commit, **updates: Any) -> None:
        version = self._commit_count(name) + 1
        state = asdict(replace(commit, **updates))
        self._commits(name).create_text(f"{version}.json", json.dumps(state))
        log.info("Stored version %d of %s/%s", version, self.root, name)

    def _open(self, name: str) -> _DataFolder:
        if not (version := self._commit_count(name)):
            raise FileNotFoundError(f"{self.root} holds no table named {name}")
        state = json.loads(self._commits(name).read_text(f"{version}.json"))
        return self._data(name, _Commit(**state))

    def _open_or_new(self, name: str, df: DataFrame) -> _DataFolder:
        new_table = self._data(name, _Commit(df.schema.jsonValue()))
        return self._open(name) if self.exists(name) else new_table
