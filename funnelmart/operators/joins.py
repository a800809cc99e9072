"""Skew-tolerant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from funnelmart.operators.skew import NO_HOT_KEYS, HotKeys
from funnelmart.session import get_shuffle_partitions, write_scratch

_SALT = "_salt"
_PACKED_KEYS = "_keys"
_LOOKUP_JOINS = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(df: DataFrame, parts: int = 1) -> bool:
    """Whether each of ``parts`` equal parts is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold * parts
    )


def materialize_for_size_estimate(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup estimated as too large to broadcast, so Spark uses its actual size.

    Spark assumes that a filter or an aggregation returns as many rows as its input.
    """
    return lookup if fits_broadcast(lookup) else write_scratch(lookup)


def _with_packed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Pack each side's join keys into a struct, where nulls compare as equal."""
    key_struct = struct(*keys)
    return left.withColumn(_PACKED_KEYS, key_struct), right.withColumn(
        _PACKED_KEYS, key_struct
    ).drop(*keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    left, right = _with_packed_keys(left, right, keys)
    return left.join(right, _PACKED_KEYS, how).drop(_PACKED_KEYS)


def _salt_join_inputs(
    facts: DataFrame, lookup: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Salt each fact row, and replicate each lookup row across all salts for its key."""
    # The partition id spreads out exact duplicates. Neither it nor the hash depends on row order,
    # so a retried task assigns each row the same salt as the failed attempt.
    salt = pmod(F.hash(*facts.columns) + spark_partition_id().cast("long"), hot.parts)
    all_salts = explode(sequence(lit(0), hot.parts - 1))
    # Hot keys are matched by hash, which is type-dependent, so cast to the fact table's key types.
    key_casts = {key: col(key).cast(facts.schema[key].dataType) for key in hot.keys}
    return (
        facts.withColumn(_SALT, salt.cast("int")),
        lookup.withColumns(key_casts).withColumn(_SALT, all_salts),
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``facts`` many-to-one to a ``lookup`` that has one row per key.

    Spark broadcasts a lookup that is within the session's threshold. Otherwise both sides are
    shuffled, and hot keys are salted across several tasks that each get a copy of the lookup row.
    Spark's built-in skew join optimization is not enough here: it skips any join whose lookup
    comes directly from an aggregation on the same key.

    Pass ``hot`` to skip skew detection on the facts. It may cover a subset of the join keys.
    """
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"A lookup join is one of {_LOOKUP_JOINS}, not {how!r}")
    if fits_broadcast(lookup):
        hot = NO_HOT_KEYS
    elif fits_broadcast(lookup, parts=get_shuffle_partitions(facts.sparkSession)):
        lookup = lookup.hint("shuffle_hash")
    if hot is None:
        hot = HotKeys.measure(facts, keys)
    if hot:
        facts, lookup = _salt_join_inputs(facts, lookup, hot)
        keys = [*keys, _SALT]
    if null_safe:
        facts, lookup = _with_packed_keys(facts, lookup, keys)
        keys = [_PACKED_KEYS]
    if hot:
        facts = hot.spread(facts, keys)
    return facts.join(lookup, list(keys), how).drop(_SALT, _PACKED_KEYS)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key exists in ``right``, using null-safe equality."""
    return lookup_join(
        left, right.select(*keys).distinct(), keys, "left_semi", null_safe=True
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key does not exist in ``right``, using null-safe equality."""
    return lookup_join(
        left, right.select(*keys).distinct(), keys, "left_anti", null_safe=True
    )
