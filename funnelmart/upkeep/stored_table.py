"""Base class for incrementally maintained warehouse tables that track their inputs.

Each commit's bookmark records which raw files have been processed, whether by a full rebuild or an
incremental refresh. A refresh applies only the remaining files, so it is idempotent and safe to
restart. It resumes from the latest rebuild and never reverts the table to an earlier state.
"""

import datetime as dt
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from funnelmart.config import MarketingConfig
from funnelmart.operators.joins import anti_join
from funnelmart.session import write_scratch
from funnelmart.sources.deliveries import Snapshot
from funnelmart.sources.warehouse import Bookmark, Warehouse


def checksum(*columns: str) -> Column:
    """Return an aggregate string checksum of ``columns`` that is independent of row order."""
    return F.sum(xxhash64(*columns).cast("decimal(38, 0)")).cast("string")


class StoredTable(ABC):
    """A warehouse table whose target state is defined by snapshots of its raw ``sources``."""

    name: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    partition_by: ClassVar[str | None] = None

    def __init__(
        self, warehouse: Warehouse, config: MarketingConfig, *sources: Snapshot
    ):
        self.warehouse = warehouse
        self.config = config
        self.sources = sources
        # Versions of mutable (not append-only) inputs, keyed by name.
        self.versions: Mapping[str, object] = {}

    @abstractmethod
    def build(self, *source_dfs: DataFrame) -> DataFrame:
        """Compute the full table from all rows of each source."""

    @abstractmethod
    def changes(self, *new_rows: DataFrame) -> DataFrame:
        """Compute the rows to upsert on ``keys`` from the new rows of each source."""

    def change_marks(self) -> dict[str, Column]:
        """Return the change-tracking columns of ``changes`` and their values for unchanged rows."""
        return {}

    def is_deleted(self) -> Column:
        """Return the condition that marks a row of ``changes`` as a delete."""
        return lit(False)

    def as_of(self, cutoff: dt.datetime) -> Self:
        """Return a copy whose sources are limited to raw rows loaded before ``cutoff``."""
        table = copy(self)
        table.sources = [source.before(cutoff) for source in self.sources]
        return table

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the stored table, optionally limited to ``partitions``."""
        return self.warehouse.read(self.name, partitions)

    def rebuild(self, **metadata: str) -> DataFrame:
        """Recompute and overwrite the full table, adding ``metadata`` to its bookmark."""
        df = self.build(*(source.rows() for source in self.sources))
        return self.warehouse.replace(
            self.name, df, self._target() | metadata, self.partition_by
        )

    def build_if_missing(self) -> DataFrame:
        """Build the table if it does not exist; otherwise return it as is, even if stale."""
        return self.read() if self.warehouse.exists(self.name) else self.rebuild()

    def refresh(self) -> DataFrame:
        """Apply new data incrementally.

        An existing table is rebuilt only if a processed raw file or the configuration has changed.
        """
        applied, target = self._applied(), self._target()
        if not applied:
            return self.rebuild()
        applied_sources = self.applied_sources()
        if applied == target["applied"] or any(
            map(Snapshot.predates, self.sources, applied_sources)
        ):
            return self.read()
        is_append_only = all(map(Snapshot.extends, self.sources, applied_sources))
        if applied["config"] != repr(self.config) or not is_append_only:
            return self.rebuild()
        changes = self.changes(*map(Snapshot.rows_since, self.sources, applied_sources))
        if tracking_columns := self.change_marks():
            changes = self.warehouse.replace(self._changes_table, changes, target).drop(
                *tracking_columns
            )
        elif self.partition_by:
            changes = write_scratch(changes)
        self.store_changes(changes, target)
        return self.read()

    def store_changes(self, changes: DataFrame, bookmark: Bookmark) -> None:
        """Write the changes and the bookmark in a single commit."""
        upsert = (
            self.warehouse.rewrite_partitions
            if self.partition_by
            else self.warehouse.merge
        )
        upsert(
            self.name,
            changes,
            self.keys,
            delete_when=self.is_deleted(),
            bookmark=bookmark,
        )

    def with_change_marks(self) -> DataFrame:
        """Return the table with change-tracking columns from the latest refresh that had new data.

        These columns are stored with that refresh's rows in ``<name>_changes``, not in the table.
        """
        df = self.read().withColumns(self.change_marks())
        warehouse = self.warehouse
        if warehouse.bookmark(self._changes_table) != warehouse.bookmark(self.name):
            return df
        changes = warehouse.read(self._changes_table)
        return anti_join(df, changes, self.keys).unionByName(
            changes.filter(~self.is_deleted())
        )

    def applied_sources(self) -> list[Snapshot]:
        """Return the source snapshots recorded in the table's bookmark."""
        return list(map(Snapshot.recall, self.sources, self._applied()["sources"]))

    def changed_versions(self) -> set[str]:
        """Return the keys of ``versions`` that were added, removed or changed since last commit."""
        current = self.versions
        applied = self._applied()["versions"]
        return {
            name
            for name in {*current, *applied}
            if current.get(name) != applied.get(name)
        }

    @property
    def _changes_table(self) -> str:
        return f"{self.name}_changes"

    def _applied(self) -> dict | None:
        return self.warehouse.bookmark(self.name).get("applied")

    def _target(self) -> dict:
        source_states = [source.mark for source in self.sources]
        applied = {
            "config": repr(self.config),
            "sources": source_states,
            "versions": self.versions,
        }
        return {"applied": applied, "write": uuid.uuid4().hex}
