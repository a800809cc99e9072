"""Test that skew handling spreads hot keys across partitions without changing results."""

import datetime as dt
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, spark_partition_id, when

from funnelmart.operators.groups import (
    exact_median,
    with_lookback_columns,
    add_global_row_number,
    with_group_aggregates,
)
from funnelmart.operators.joins import (
    fits_broadcast,
    lookup_join,
    semi_join,
    materialize_for_size_estimate,
    anti_join,
)
from funnelmart.operators.skew import (
    ROWS_PER_TASK_CONF,
    HotKeys,
    repartition_unless_skewed,
    repartition_by_row_count,
)
from funnelmart.operators.visits import compute_session_changes, touches_to_sessions
from funnelmart.sources.raw import TOUCHPOINTS
from tests.support import to_multiset, make_df, session_settings

ROWS = 6000


@pytest.fixture(autouse=True)
def with_small_partitions_merged(spark, as_if_large):
    """Enable AQE coalescing; rows must stay distributed even when small partitions are merged."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        yield


@pytest.fixture(params=["distinct rows", "exact copies", "null key"])
def skewed(spark, request):
    """Return a DataFrame in which half of the rows share one hot key."""
    row_id, is_hot = col("id"), col("id") % 2 == 0
    hot_key = lit(None if request.param == "null key" else -1).cast("long")
    value = when(is_hot & lit(request.param == "exact copies"), 7).otherwise(row_id)
    return spark.range(0, ROWS, 1, 16).select(
        when(is_hot, hot_key).otherwise(row_id % 499).alias("key"), value.alias("value")
    )


def max_partition_share(df, condition=True):
    """Return the largest per-partition count of rows matching `condition`, divided by `ROWS`."""
    rows = df.select("*", spark_partition_id(), lit(condition)).collect()
    return max(Counter(row[-2] for row in rows if row[-1]).values()) / ROWS


def test_uniform_keys_are_not_hot(spark):
    assert not HotKeys.measure(spark.range(ROWS), ["id"])


@pytest.mark.parametrize("size", [ROWS // 4, ROWS])
def test_repartition_by_row_count_bounds_partition_size(spark, size):
    with session_settings(spark, {ROWS_PER_TASK_CONF: "150"}):
        shuffled_df = repartition_by_row_count(spark.range(size), ["id"], size)
    assert shuffled_df.count() == size
    assert max_partition_share(shuffled_df) * ROWS < 2 * 150


def test_repartition_unless_skewed_bounds_partition_size(spark):
    with session_settings(spark, {ROWS_PER_TASK_CONF: "150"}):
        assert (
            max_partition_share(repartition_unless_skewed(spark.range(ROWS), ["id"]))
            * ROWS
            < 2 * 150
        )


@pytest.mark.parametrize("shared_touches", [0, ROWS // 2])
def test_sessionization_bounds_partition_size(spark, shared_touches):
    start = dt.datetime(2025, 1, 1)
    one_second = dt.timedelta(seconds=1)
    user_ids = [
        "shared" if n < shared_touches else f"user {n // 3}" for n in range(ROWS)
    ]
    touches = [
        (n, user_id, start + n * one_second) for n, user_id in enumerate(user_ids)
    ]
    incoming_df = touches_to_sessions(
        make_df(spark, TOUCHPOINTS, touches + touches[::10])
    )
    with session_settings(spark, {ROWS_PER_TASK_CONF: "300"}):
        sessions_df = compute_session_changes(
            incoming_df.limit(0), incoming_df, dt.timedelta(minutes=30)
        )
    assert to_multiset(sessions_df.select("user_id", "touches")) == to_multiset(
        Counter(user_ids).items()
    )
    assert 3 * max_partition_share(sessions_df) * ROWS < 2 * 300


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_key(skewed, how):
    lookup_df = (
        skewed.filter("key % 3 != 0").groupBy("key").agg(F.min("value").alias("least"))
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))
    assert max_partition_share(joined_df) < 0.3


def test_fits_broadcast_respects_session_threshold(spark):
    assert not fits_broadcast(spark.range(10))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        digit_counts_df = (
            spark.range(10**6).groupBy((col("id") % 10).alias("digit")).count()
        )
        assert not fits_broadcast(digit_counts_df)
        assert fits_broadcast(materialize_for_size_estimate(digit_counts_df))
        assert not fits_broadcast(materialize_for_size_estimate(spark.range(10**6)))


def test_group_aggregates_distribute_hot_key(skewed):
    expected_df = skewed.withColumn(
        "sum", F.sum("value").over(Window.partitionBy("key"))
    )
    actual_df = with_group_aggregates(skewed, ["key"], {"sum": F.sum("value")})
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert max_partition_share(actual_df, col("key").isNull() | (col("key") < 0)) < 0.3


def recent_values(window):
    return {
        "previous": lag("value").over(window),
        "recent": F.sum("value").over(window.rowsBetween(-6, 0)),
    }


def test_lookback_distributes_hot_key(skewed):
    expected_df = skewed.withColumns(
        recent_values(Window.partitionBy("key").orderBy("value"))
    )
    actual_df = with_lookback_columns(skewed, ["key"], ["value"], 6, recent_values)
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert max_partition_share(actual_df) < 0.35 < max_partition_share(expected_df)


def test_lookback_spans_slices_shorter_than_window(spark):
    df = make_df(
        spark, "key bigint, value bigint", [(1, 2**n) for n in range(12)] + [(1, None)]
    )
    expected_df = df.withColumns(
        recent_values(Window.partitionBy("key").orderBy("value"))
    )
    assert to_multiset(
        with_lookback_columns(df, ["key"], ["value"], 6, recent_values)
    ) == to_multiset(expected_df)


def test_partition_assignment_is_deterministic_on_shuffle_recompute(spark, skewed):
    lookback_df = with_lookback_columns(skewed, ["key"], ["value"], 6, recent_values)
    salted_df = lookup_join(lookback_df, skewed.groupBy("key").count(), ["key"], "left")
    partition_ids_df = salted_df.withColumn("partition", spark_partition_id())
    before = to_multiset(partition_ids_df)
    # Simulate executor loss by unregistering its shuffle output, as Spark does.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(partition_ids_df) == before


def test_global_row_number_is_ordered_across_partitions(skewed):
    numbered_df = add_global_row_number(skewed, [desc("key"), "value"], "position")
    sorted_rows = skewed.orderBy(desc("key"), "value").collect()
    assert numbered_df.collect() == [
        (position, *row) for position, row in enumerate(sorted_rows, 1)
    ]
    assert max_partition_share(numbered_df) < 0.3


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(3)
    groups = {
        key: [rng.randrange(-spread, spread) for _ in range(size)]
        for key, (size, spread) in enumerate(
            (size, spread)
            for size in (1, 2, 3, 4, 101, 500)
            for spread in (2, 5000, 10**12)
        )
    }
    df = make_df(
        spark, "key bigint, value bigint", [(k, v) for k in groups for v in groups[k]]
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(exact_median(df, ["key"], "value").collect()) == expected


def test_semi_and_anti_joins_are_null_safe(spark):
    df = make_df(
        spark, "a bigint, b string", [(1, None), (1, "x"), (None, None), (None, None)]
    )
    keys_df = make_df(
        spark, "a bigint, b string", [(None, None), (None, None), (1, "x")]
    )
    assert to_multiset(semi_join(df, keys_df, ["a", "b"])) == to_multiset(
        [(1, "x"), (None, None), (None, None)]
    )
    assert to_multiset(anti_join(df, keys_df, ["a", "b"])) == to_multiset([(1, None)])
