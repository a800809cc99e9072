"""Exact money arithmetic.

Tables store pounds as doubles with at most two decimal places. Floating-point sums depend on
partitioning, so sums and comparisons use integer pence.
"""

import sys
from fractions import Fraction

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, zeroifnull

from funnelmart.functions.columns import ColumnOrName, as_column


def pence(amount: ColumnOrName) -> Column:
    """Convert pounds to integer pence."""
    return rint(as_column(amount) * 100).cast("long")


def pence_to_pounds(amount: ColumnOrName) -> Column:
    """Convert pence to pounds."""
    return as_column(amount) / 100


def money_sum(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum pounds exactly over a group or window, returning 0 if there are no non-null values."""
    total_pence = F.sum(pence(amount))
    return pence_to_pounds(
        zeroifnull(total_pence if over is None else total_pence.over(over))
    )


def as_fraction(value: float) -> Fraction:
    """Convert a float to a Fraction via its decimal representation, so 0.7 is exactly 7/10."""
    return Fraction(str(value))


def round_half_away_from_zero(quotient: Column) -> Column:
    """Round a quotient of two integers to the nearest integer, with ties away from zero.

    If the numerator is below 2**50, the quotient is either an exact tie or differs from one by
    more than the floating-point error. Scaling by 1 + epsilon therefore only affects ties, and is
    much cheaper than decimal division. Adding 0.0 normalizes negative zero.
    """
    return rint(quotient * (1 + sys.float_info.epsilon)) + 0.0


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return the rounded ratio of two integers, or null if either is null or the divisor is 0."""
    scale = 10.0**decimals
    return (
        round_half_away_from_zero(try_divide(as_column(numerator) * scale, denominator))
        / scale
    )


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return the ratio of two integers as a rounded percentage."""
    return rounded_ratio(as_column(numerator) * 100.0, denominator, decimals)


def money_per_unit(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return pounds per unit, to the nearest penny, or null if ``count`` is null or 0."""
    return pence_to_pounds(round_half_away_from_zero(try_divide(pence(amount), count)))
