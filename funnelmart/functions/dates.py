"""Date arithmetic and range windows over calendar days."""

import datetime as dt

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    dayofmonth,
    dayofweek,
    last_day,
    lit,
    month,
    quarter,
    trunc,
    unix_date,
    year,
    zeroifnull,
)

from funnelmart.functions.columns import ColumnOrName, as_column, bit_mask

DAYS_PER_WEEK = 7
MONTHS_PER_YEAR = 12


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def min_date_literal() -> Column:
    """Return the minimum date, 0001-01-01, as a literal."""
    return lit(dt.date.min.isoformat()).cast("date")


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: ColumnOrName) -> Column:
    """Return months since January of year 1, so consecutive months are consecutive integers."""
    return ((year(date) - 1) * MONTHS_PER_YEAR + month(date) - 1).cast("long")


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return add_months(min_date_literal(), as_column(month_index).cast("int"))


def cohort_age_month(date: ColumnOrName, cohort_month: ColumnOrName) -> Column:
    """Return calendar months from the cohort month to the date: 31 January to 1 February is 1."""
    return month_number(date) - month_number(cohort_month)


def days_in_month(date: ColumnOrName) -> Column:
    """Return the number of days in the date's month."""
    return dayofmonth(last_day(date))


def count_distinct_days_in_month(date: ColumnOrName) -> Column:
    """Count the distinct dates in a group. All dates must fall in the same month.

    Days are aggregated into an integer bitmap, which avoids the second shuffle of a distinct count.
    """
    return bit_count(bit_or(bit_mask(dayofmonth(date)))).cast("long")


def calendar_features(date: ColumnOrName) -> dict[str, Column]:
    """Return seasonality features keyed by name. Day of week runs from 1 (Sunday) to 7 (Saturday)."""
    features = {
        "day_of_week": dayofweek(date),
        "month": month(date),
        "month_of_year": month(date),
        "quarter": quarter(date),
        "split_date": unix_date(date),
    }
    return {name: feature.cast("long") for name, feature in features.items()}


def calendar_day_window(*keys: str, date: str = "date") -> WindowSpec:
    """Return a window partitioned by ``keys`` whose range frames are measured in calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date(date))


def trailing_sum(value: ColumnOrName, days: int, window: WindowSpec) -> Column:
    """Return the rolling sum of integers over the ``days`` calendar days ending on the row's date.

    ``window`` must come from ``calendar_day_window``. Subtracting two running totals costs the
    same for any window length, whereas a sliding frame would be re-aggregated for each row.
    """

    def running_total(days_back: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -days_back)
        return zeroifnull(F.sum(value).over(frame))

    return running_total(0) - running_total(days)
