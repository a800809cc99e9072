"""Deterministic random assignment and masking."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from funnelmart.functions.draws import DEFAULT_SEED, sample_category, hash_uniform


def assign_weighted_category(
    df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, float],
    seed: int = DEFAULT_SEED,
    output_column: str = "category",
) -> DataFrame:
    """Add a uniform random ``draw`` per key and the weighted category it maps to.

    The draw is a hash of the key, seed and output column name, so columns derived from the category
    stay consistent with it, and adding rows never changes existing assignments.
    """
    with_draw = df.withColumn("draw", hash_uniform(keys, output_column, seed))
    return with_draw.withColumn(output_column, sample_category(col("draw"), weights))


def inject_nulls(
    df: DataFrame,
    keys: Sequence[str],
    null_rates: Mapping[str, float],
    seed: int = DEFAULT_SEED,
    prefix: str = "",
) -> DataFrame:
    """Set each column in ``null_rates`` to null for the given fraction of keys, independently.

    With a ``prefix``, the masked columns are added alongside the originals.
    """
    return df.withColumns(
        {
            prefix
            + column: when(
                hash_uniform(keys, f"blank {column}", seed) >= rate, col(column)
            )
            for column, rate in null_rates.items()
        }
    )
