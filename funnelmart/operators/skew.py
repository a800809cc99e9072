"""Detect data skew: hot keys that have too many rows for one task.

An always-on campaign, a shared login or a burst of redelivered rows can put a large fraction of a
table under one key. Aggregations tolerate this, as Spark partially aggregates before the shuffle.
Joins and windows do not, so they use ``HotKeys`` to decide which keys to split. Splitting does not
change the results.
"""

import logging
import math
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, pmod, when, xxhash64

from funnelmart.session import get_shuffle_partitions, write_scratch

log = logging.getLogger(__name__)

# Session config: keys with at most this many rows are not worth splitting.
MIN_HOT_ROWS_CONF = "spark.funnelmart.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 25_000
# Session config: target rows per sort or aggregation task after ``repartition_by_row_count``.
ROWS_PER_TASK_CONF = "spark.funnelmart.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# An oversized key causes a straggler task once it reaches this row count or this share of all rows.
_STRAGGLER_ROWS = 1_000_000
_STRAGGLER_SHARE = 1 / 16

_BUCKETS_PER_PARTITION = 64
_MAX_BUCKETS = 65_536


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is not worth splitting."""
    return max(int(spark.conf.get(MIN_HOT_ROWS_CONF, str(_DEFAULT_MIN_HOT_ROWS))), 1)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to hold in memory."""
    return max(int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))), 1)


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a key, and the number of splits for each.

    Counting buckets instead of keys needs only one narrow scan and bounds the size of the result.
    The few non-hot keys that hash to a hot bucket are split along with it.
    """

    keys: tuple[str, ...]
    buckets: int
    splits: Mapping[int, int]
    partitions: int
    row_count: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
    ) -> "HotKeys":
        """Count rows per hash bucket, and plan splits of half the skew threshold for hot buckets.

        The threshold scales with the table size and partition count, capped at ``max_rows``.
        A bucket is hot when its row count exceeds the median by more than the threshold.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        num_buckets = min(num_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
        bucket_counts = dict(
            df.groupBy(_hash_bucket(keys, num_buckets)).count().collect()
        )
        total_rows = sum(bucket_counts.values())
        median_rows = statistics.median(
            bucket_counts.get(bucket, 0) for bucket in range(num_buckets)
        )
        oversized_rows = total_rows / num_partitions / 2
        straggler_rows = min(total_rows * _STRAGGLER_SHARE, _STRAGGLER_ROWS)
        threshold = min(
            max(oversized_rows, straggler_rows, get_min_hot_rows(df.sparkSession)),
            max_rows,
        )
        splits = {
            bucket: math.ceil(2 * count / threshold)
            for bucket, count in bucket_counts.items()
            if count - median_rows > threshold
        }
        if splits:
            log.info(
                "Splitting about %d hot values of %s", len(splits), ", ".join(keys)
            )
        target_partitions = min(num_partitions, math.ceil(4 * total_rows / threshold))
        return cls(tuple(keys), num_buckets, splits, target_partitions, total_rows)

    def __bool__(self) -> bool:
        return bool(self.splits)

    @property
    def is_hot(self) -> Column:
        """Whether the row's key falls in a hot bucket; never null."""
        return _hash_bucket(self.keys, self.buckets).isin(*self.splits)

    @property
    def parts(self) -> Column:
        """The number of splits for the row's key: 1 unless it is hot."""
        split_map = create_map(
            *(lit(value) for item in self.splits.items() for value in item)
        )
        return when(
            self.is_hot, split_map[_hash_bucket(self.keys, self.buckets)]
        ).otherwise(1)

    @property
    def total_parts(self) -> int:
        """The total number of splits across all hot buckets."""
        return sum(self.splits.values())

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the non-hot rows and the hot rows, writing the latter to scratch for reuse."""
        return df.filter(~self.is_hot), write_scratch(df.filter(self.is_hot))

    def spread(self, df: DataFrame, split_keys: Sequence[str]) -> DataFrame:
        """Repartition by ``split_keys``, with an explicit partition count based on the row count.

        Otherwise AQE coalesces partitions by compressed size. Duplicate rows compress to almost
        nothing, so it would merge the splits back together.
        """
        return df.repartition(self.partitions, *split_keys)


NO_HOT_KEYS = HotKeys(keys=(), buckets=1, splits={}, partitions=1)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``row_count`` to bound task size.

    Spark never adds shuffle partitions, and AQE coalesces them by compressed size, which is a
    fraction of the memory that sorts and aggregations use. Coalescing is therefore allowed only
    when one task per core is enough.
    """
    spark = df.sparkSession
    required_partitions = math.ceil(row_count / get_rows_per_task(spark))
    shuffle_partitions = get_shuffle_partitions(spark)
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(max(required_partitions, shuffle_partitions), *keys)


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Repartition by ``keys`` so that later per-key aggregations and windows share one shuffle.

    If any key is hot, return ``df`` unchanged so the next aggregation reduces it before shuffling.
    """
    if hot_keys is None:
        hot_keys = HotKeys.measure(df, keys)
    return df if hot_keys else repartition_by_row_count(df, keys, hot_keys.row_count)
