"""Media response curves: carry-over in time (adstock) and diminishing returns (saturation)."""

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from funnelmart.functions.columns import ColumnOrName, sum_columns, as_column
from funnelmart.functions.money import as_fraction


def decayed_sum(values_by_lag: Sequence[Column], decay: float) -> Column:
    """Sum values, ordered newest first, with geometric weights 1, decay, decay**2 and so on.

    The weights share a common denominator, so integer inputs produce a single quotient of two
    integers: equal sums compare equal, and ``round_half_away_from_zero`` can round them exactly.
    """
    rate = as_fraction(decay)
    max_lag = len(values_by_lag) - 1
    denominator = rate.denominator**max_lag
    weighted_terms = (
        value * float(rate**lag * denominator)
        for lag, value in enumerate(values_by_lag)
    )
    return sum_columns(weighted_terms) / float(denominator)


def adstock(value: ColumnOrName, decay: float, lags: int, window: WindowSpec) -> Column:
    """Compute geometric adstock over the current row and ``lags`` preceding rows of ``window``.

    Lags before the start of the partition default to 0, while a null value makes the result null.
    """
    lagged_values = [F.lag(value, lag, 0).over(window) for lag in range(1, lags + 1)]
    return decayed_sum([as_column(value), *lagged_values], decay)


def hill(
    spend: ColumnOrName, half_saturation: ColumnOrName, shape: Column | float
) -> Column:
    """Evaluate the Hill curve: 0 with no spend, 0.5 at ``half_saturation``, and asymptotically 1."""
    spend = as_column(spend)
    inverse_odds = F.pow(try_divide(half_saturation, spend), shape)
    return when(spend > 0, 1 / (1 + inverse_odds)).otherwise(0.0)
