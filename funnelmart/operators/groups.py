"""Skew-safe windows, ranks and medians for groups that may be too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from funnelmart.functions.columns import ColumnOrName
from funnelmart.operators.joins import lookup_join
from funnelmart.operators.skew import HotKeys, get_min_hot_rows
from funnelmart.session import materialize, get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_NUMBER_BITS = 33
# Spark pads part file numbers to five digits, so files beyond this limit would not sort by name.
_MAX_FILES = 100_000
# The median search first buckets the data into bands of 2**12 consecutive values.
_MEDIAN_BAND_BITS = 12


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per group by ``order_cols``, with nulls sorting first.

    Only ``keys`` and ``order_cols`` are returned. Uses an aggregation instead of a window so that
    large groups are partially aggregated before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*order_cols)).alias("row"))
        .select(*keys, "row.*")
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per group by ``order_cols``, with nulls sorting first.

    Only ``keys`` and ``order_cols`` are returned.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("row"))
        .select(*keys, "row.*")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add group-level ``aggregates``, given as plain aggregate expressions, to every row.

    Non-hot keys use a single window. Hot keys are aggregated and joined back, which is more
    expensive but avoids processing an entire group in one task.
    """
    if hot_keys is None:
        hot_keys = HotKeys.measure(df, keys)
    group_window = Window.partitionBy(*keys)
    window_columns = {
        name: aggregate.over(group_window) for name, aggregate in aggregates.items()
    }
    if not hot_keys:
        return df.withColumns(window_columns)
    non_hot_df, hot_df = hot_keys.separate(df)
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return non_hot_df.withColumns(window_columns).unionByName(
        lookup_join(hot_df, hot_aggregates, keys, hot=hot_keys, null_safe=True)
    )


def _range_partition(
    df: DataFrame, order_cols: Sequence[ColumnOrName], num_slices: int
) -> DataFrame:
    """Range-partition ``df`` and store each row's partition ID in ``SLICE_COLUMN``.

    The source partition ID is a tiebreaker, so large runs of duplicates can span several ranges.
    """
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(num_slices, *order_cols, "_source")
        .drop("_source")
        .withColumn(SLICE_COLUMN, spark_partition_id())
    )


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``SLICE_COLUMN``, which splits each hot group into task-sized ranges.

    Slice IDs increase with ``order_cols``. Non-hot groups are not split and get a null slice ID.
    """
    unsliced_df = df.withColumn(SLICE_COLUMN, lit(None).cast("int"))
    if not hot_keys:
        return unsliced_df
    sliced_df = _range_partition(
        df.filter(hot_keys.is_hot), [*keys, *order_cols], hot_keys.total_parts
    )
    # Range boundaries are sampled, so materialize the slices to keep them stable across reuses.
    return unsliced_df.filter(~hot_keys.is_hot).unionByName(materialize(sliced_df))


def _get_lookback_rows(
    sliced_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], lookback: int
) -> DataFrame:
    """Return copies of at least the ``lookback`` rows that precede each slice.

    ``_serves`` holds the ID of the slice that each row is copied to.
    """
    descending_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        *map(desc, order_cols)
    )
    preceding_window = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(-lookback, -1)
    )
    slice_tails = (
        sliced_df.filter(isnotnull(SLICE_COLUMN))
        .withColumn("_from_end", F.row_number().over(descending_window))
        .filter(col("_from_end") <= lookback)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(collect_list(struct(*sliced_df.columns)).alias("tail"))
    )
    lookback_rows = flatten(collect_list("tail").over(preceding_window))
    return slice_tails.select(
        col(SLICE_COLUMN).alias("_serves"), lookback_rows.alias("lead_in")
    ).select("_serves", inline("lead_in"))


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows within each group.

    ``build_columns`` creates the columns from the ordered window. Rows that tie on ``order_cols``
    must have equal values in every input those columns read. Hot groups are processed in slices,
    each padded with its preceding rows, so the result matches a single window over the whole group.
    """
    if hot_keys is None:
        hot_keys = HotKeys.measure(df, keys)
    if not hot_keys:
        return df.withColumns(
            dict(build_columns(Window.partitionBy(*keys).orderBy(*order_cols)))
        )
    sliced_df = slice_hot_groups(df, keys, order_cols, hot_keys)
    lookback_df = _get_lookback_rows(sliced_df, keys, order_cols, lookback)
    padded_df = sliced_df.withColumn("_serves", col(SLICE_COLUMN)).unionByName(
        lookback_df
    )
    window = Window.partitionBy(*keys, "_serves").orderBy(SLICE_COLUMN, *order_cols)
    return (
        hot_keys.spread(padded_df, [*keys, "_serves"])
        .withColumns(dict(build_columns(window)))
        .filter(col("_serves").eqNullSafe(col(SLICE_COLUMN)))
        .drop("_serves", SLICE_COLUMN)
    )


def add_global_row_number(
    df: DataFrame, order_cols: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort ``df`` and prepend a 1-based row number column without using a global window.

    Each range partition numbers its own rows, offset by the row count of the preceding partitions.
    The output partitions are ordered, so files written from them are ordered too.
    """
    local_index = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
    spark = df.sparkSession
    num_slices = min(
        1 + df.count() // get_min_hot_rows(spark),
        get_shuffle_partitions(spark),
        _MAX_FILES,
    )
    sorted_df = _range_partition(df, order_cols, num_slices).sortWithinPartitions(
        *order_cols
    )
    indexed_df = materialize(sorted_df.withColumn("_place", local_index))
    preceding_count = F.sum("count").over(Window.orderBy(SLICE_COLUMN)) - col("count")
    offsets = (
        indexed_df.groupBy(SLICE_COLUMN)
        .count()
        .select(SLICE_COLUMN, preceding_count.alias("_offset"))
    )
    row_number = col("_offset") + col("_place") + 1
    # Safe to broadcast: there is one offset per shuffle partition, regardless of table size.
    return indexed_df.join(broadcast(offsets), SLICE_COLUMN).select(
        row_number.alias(output_col), *df.columns
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null integer column for each non-null key.

    Even-sized groups average the two middle values. Spark's built-in median collects a group's
    distinct values in one task. This uses a coarse histogram to find the one or two bands that
    contain the median, then ranks only those bands.
    """
    count = col("count")
    group_size = col("size")
    preceding_count = col("before")
    contains_median = (2 * preceding_count <= group_size) & (
        2 * (preceding_count + count) >= group_size
    )
    group_window = Window.partitionBy(*keys)
    banded_df = df.select(
        *keys, value_col, shiftright(value_col, _MEDIAN_BAND_BITS).alias("band")
    )
    median_bands = (
        banded_df.groupBy(*keys, "band")
        .count()
        .withColumn("size", F.sum(count).over(group_window))
        .withColumn("before", F.sum(count).over(group_window.orderBy("band")) - count)
        .filter(contains_median)
        .drop("count")
    )
    band_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    return (
        banded_df.groupBy(*keys, "band", value_col)
        .count()
        .join(median_bands, [*keys, "band"])
        .withColumn("before", preceding_count + F.sum(count).over(band_window) - count)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
