"""Streaming sinks for warehouse tables that neither lose nor duplicate rows on restart."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelmart.operators.joins import semi_join, anti_join
from funnelmart.session import write_scratch
from funnelmart.sources.warehouse import Bookmark, Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# Late rows must not be dropped, so there is no watermark and the unbounded state is kept off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and micro-batch size options for a stream.

    Without an ``interval``, such as "5 minutes", the stream processes all available data and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = StreamOptions()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any RocksDB state store settings that the session has not already set."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: BatchHandler,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Call ``process_batch`` on each micro-batch of new or updated rows, then return ``table``.

    The checkpoint is stored in the table's directory so that the two stay together. Spark replays
    the last batch after a failure, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.root}/{table}/stream")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.read(table)


def upsert_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a streaming aggregation into a table. Replaying a batch rewrites the same rows."""
    warehouse.create_if_missing(table, stream_df.schema)
    return run_stream(
        stream_df,
        warehouse,
        table,
        lambda df, _: warehouse.merge(table, df, keys),
        options,
    )


def build_batch_bookmark(batch_id: int) -> Bookmark:
    """Return the bookmark that marks a micro-batch as committed to a table."""
    return {"batch": batch_id}


def append_idempotent(
    warehouse: Warehouse, table: str, df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch unless it has already been committed to the table."""
    if warehouse.bookmark(table) != build_batch_bookmark(batch_id):
        warehouse.append(table, df, build_batch_bookmark(batch_id))


def filter_new_rows(
    batch_df: DataFrame, warehouse: Warehouse, table: str, id_column: str
) -> DataFrame:
    """Return the batch rows that are not already in the table, comparing all of its columns.

    Duplicates always share a partition, so only the batch's partitions are read, and only existing
    rows whose ID appears in the batch are compared.
    """
    if not warehouse.folders(table):
        return batch_df
    existing_df = warehouse.read(table, warehouse.partitions_of(table, batch_df))
    candidates_df = write_scratch(semi_join(existing_df, batch_df, [id_column]))
    return write_scratch(anti_join(batch_df, candidates_df, existing_df.columns))
