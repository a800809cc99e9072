"""Split a corpus into size-bounded shards by extendible hashing, using only built-in functions.

Each row has a hash address, and a bucket holds the rows whose addresses share a prefix. A bucket is
split on its next bit only if it exceeds the byte limit. As the corpus grows, rows therefore move
only from shards that exceed the limit to their two child shards.

A bucket id is its prefix with a leading 1 bit: bucket 1 is the root, and bucket b splits into
2b and 2b + 1. The directory maps slots (fixed-width prefixes) to buckets. Instead of doubling the
whole directory for one deep bucket, another page of wider slots is added for that bucket only.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from funnelmart.llm.corpus import unique_column_name, text_or_empty, with_struct_fields
from funnelmart.session import write_scratch

# The id hash determines a row's shard. Text hash bits follow, so that skewed ids can be split.
_ID_BITS = 40
_TEXT_BITS = 22
ADDRESS_BITS = _ID_BITS + _TEXT_BITS

# A page gets this many more bits than uniform splitting would need, capped at _MAX_PAGE_BITS.
_SPARE_BITS = 8
_MAX_PAGE_BITS = 14


def _text_size_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long")


def address() -> Column:
    """Return a row's hash with a leading 1 bit. Every bucket containing the row is a prefix."""
    id_hash = shiftrightunsigned(xxhash64(col("doc_id").cast("string")), 64 - _ID_BITS)
    text_hash = shiftrightunsigned(xxhash64(text_or_empty()), 64 - _TEXT_BITS)
    return shiftleft(id_hash + (1 << _ID_BITS), _TEXT_BITS) + text_hash


@dataclass(frozen=True)
class DirectoryPage:
    """A mapping from each non-empty ``slot`` of ``width`` bits to its ``shard``."""

    width: int
    slots: DataFrame


def _assign_slots_to_buckets(
    df: DataFrame, min_depth: int, width: int, max_bytes: int
) -> DataFrame:
    """Assign each slot to its shallowest ancestor bucket that needs no split, or null if none."""
    slot_stats_df = df.groupBy(
        shiftright("address", ADDRESS_BITS - width).alias("slot")
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    depths = explode(sequence(lit(min_depth), lit(width)))
    bucket = call_function("shiftright", col("slot"), width - col("depth"))
    # Each window partition holds at most one page of slots, regardless of the row count.
    bucket_window = Window.partitionBy("bucket")
    bucket_bytes = F.sum("bytes").over(bucket_window)
    shard = struct(
        col("bucket").alias("shard_id"),
        col("depth").alias("shard_depth"),
        bucket_bytes.alias("shard_bytes"),
        (bucket_bytes > max_bytes).alias("oversized"),
    )
    is_leaf = (bucket_bytes <= max_bytes) | (
        F.min("low").over(bucket_window) == F.max("high").over(bucket_window)
    )
    return (
        slot_stats_df.withColumn("depth", depths)
        .withColumn("bucket", bucket)
        .withColumn("shard", when(is_leaf, shard))
        .groupBy("slot", "bytes")
        .agg(F.min("shard").alias("shard"))
    )


def build_directory(docs: DataFrame, max_bytes: int) -> list[DirectoryPage]:
    """Split buckets until each holds at most ``max_bytes`` of UTF-8 text or a single address.

    Texts are scanned once, and only per-slot byte counts are shuffled. Each additional page
    processes only the rows of buckets that still exceed the limit.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be able to hold at least one byte")
    pending_df = write_scratch(
        docs.select(address().alias("address"), _text_size_bytes().alias("bytes"))
    )
    largest_bytes = pending_df.agg(F.sum("bytes")).first()[0] or 0
    pages, width = [], 0
    while largest_bytes is not None:
        required_bits = math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
        page_bits = (
            _MAX_PAGE_BITS
            if pages
            else min(required_bits + _SPARE_BITS, _MAX_PAGE_BITS)
        )
        depth = width
        width = min(width + page_bits, ADDRESS_BITS)
        slots_df = write_scratch(
            _assign_slots_to_buckets(pending_df, depth, width, max_bytes)
        )
        pages.append(
            DirectoryPage(width, slots_df.filter(isnotnull("shard")).drop("bytes"))
        )
        overflow_df = slots_df.filter(isnull("shard"))
        largest_bytes = overflow_df.agg(F.max("bytes")).first()[0]
        join_condition = shiftright("address", ADDRESS_BITS - width) == col("slot")
        pending_df = pending_df.join(
            overflow_df.select("slot"), join_condition, "left_semi"
        )
    return pages


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``n_bytes``, ``shard_id``, ``shard_depth``, ``shard_bytes`` and ``oversized`` columns.

    A null text counts as zero bytes, and a null id is hashed like any other. Hashing cannot split a
    single text or exact duplicate rows: if they exceed ``max_bytes``, they get a dedicated shard,
    and only such shards are ``oversized``. The result is independent of row order and partitioning.
    """
    df = docs.withColumn("n_bytes", _text_size_bytes())
    shard_cols = []
    for page in build_directory(docs, max_bytes):
        slot_col = unique_column_name(df, "slot")
        shard_col = unique_column_name(df, "shard")
        join_condition = shiftright(address(), ADDRESS_BITS - page.width) == col(
            slot_col
        )
        df = df.join(page.slots.toDF(slot_col, shard_col), join_condition, "left").drop(
            slot_col
        )
        shard_cols.append(shard_col)
    return with_struct_fields(df, coalesce(*shard_cols)).drop(*shard_cols)


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write each shard from ``assign_shards`` to ``<path>/shard_id=<id>`` and read them back."""
    sharded_df = assign_shards(docs, max_bytes)
    sharded_df.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
