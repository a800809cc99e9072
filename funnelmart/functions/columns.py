"""General helpers for building column expressions."""

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    get,
    isnotnull,
    lit,
    log2,
    nullif,
    sequence,
    size,
    translate,
    trim,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, map(isnotnull, columns))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more terms, or null if any term is null."""
    return reduce(operator.add, terms)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. The first match is used."""
    first, *rest = cases
    case_expr = reduce(lambda acc, case: acc.when(*case), rest, when(*first))
    return case_expr.otherwise(otherwise)


def total(column: ColumnOrName) -> Column:
    """Sum a count column over a group, returning 0 if there are no non-null values."""
    return zeroifnull(F.sum(column))


def bit_mask(position: Column) -> Column:
    """Return a long with only bit ``position`` (0 to 63) set. Use ``bit_or`` to build a bitset."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so case folding never merges addresses in other scripts."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def array_ceiling_search(sorted_values: Column, value: Column) -> Column:
    """Return the first element >= ``value`` in a sorted, non-empty array, or null if there is none.

    Uses binary search, so long arrays cost little more per row than short ones.
    """

    def advance_index(index: Column, exponent: Column) -> Column:
        next_index = index + bit_mask(exponent).cast("int")
        return when(get(sorted_values, next_index - 1) < value, next_index).otherwise(
            index
        )

    exponents = sequence(log2(size(sorted_values)).cast("int"), lit(0))
    return get(sorted_values, aggregate(exponents, lit(0), advance_index))
