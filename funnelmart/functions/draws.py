"""Deterministic, hash-based random sampling.

Each draw is a hash of a seed, a salt and the row's key. Unlike ``rand``, it does not depend on
partitioning or row order, so reruns and task retries produce the same values.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64

from funnelmart.functions.columns import ColumnOrName, case_when
from funnelmart.functions.money import as_fraction

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


def hash_uniform(keys: Sequence[ColumnOrName], salt: str, seed: int) -> Column:
    """Return a uniform value in [0, 1). Draws with different salts are independent."""
    # Spark's hash skips nulls, so add null flags to distinguish the keys (1, null) and (null, 1).
    digest = xxhash64(lit(seed), lit(salt), *keys, *map(isnull, keys))
    return shiftrightunsigned(digest, 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS


def sample_category(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform draw in [0, 1) to a category using the cumulative weights."""
    if min(weights.values()) < 0 or not math.isclose(sum(weights.values()), 1):
        raise ValueError(
            f"Weights must be non-negative and add up to 1, got {dict(weights)}"
        )
    thresholds = accumulate(as_fraction(weight) for weight in weights.values())
    cases = [
        (draw < float(threshold), category)
        for category, threshold in zip(weights, thresholds)
    ]
    return case_when(cases, otherwise=list(weights)[-1])
