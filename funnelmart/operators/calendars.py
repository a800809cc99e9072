"""Date spines, gap filling and period aggregation.

Windows in this module run over one row per key and day or month, so the date range bounds the size
of each window partition.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    month,
    quarter,
    sequence,
    when,
    zeroifnull,
)

from funnelmart.functions.dates import month_start

DateOrColumn = dt.date | Column


def _date_sequence(start: DateOrColumn, end: DateOrColumn, step: str) -> Column:
    """Return an array of days or month start dates from ``start`` to ``end``, inclusive."""
    if step not in ("day", "month"):
        raise ValueError(f"The step is 'day' or 'month', not {step!r}")
    first_date = month_start(lit(start)) if step == "month" else lit(start)
    last_date = lit(end)
    return when(
        first_date <= last_date,
        sequence(first_date, last_date, expr(f"INTERVAL 1 {step}")),
    )


def build_calendar_grid(
    df: DataFrame,
    start: DateOrColumn,
    end: DateOrColumn,
    step: str = "day",
    output_col: str = "date",
) -> DataFrame:
    """Repeat each row for every day or month from ``start`` to ``end``, inclusive.

    Rows are exploded within their partition, so no join or shuffle is needed.
    """
    sequence_df = df.withColumn(output_col, _date_sequence(start, end, step))
    return sequence_df.withColumn(output_col, explode(output_col))


def build_date_spine(
    spark: SparkSession, start: DateOrColumn, end: DateOrColumn, step: str = "day"
) -> DataFrame:
    """Return one row per day or month from ``start`` through ``end``, with quarter and month."""
    return build_calendar_grid(spark.range(1), start, end, step).select(
        "date",
        quarter("date").cast("long").alias("quarter"),
        month("date").cast("long").alias("month_num"),
    )


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    order_col: str,
    through: Column | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add a zero-filled row for every missing step after the first row of each series.

    ``series`` must have one row per key and ``order_col``, which is a date or integer column. Each
    series ends at its last row, or extends to ``through``, which is evaluated on that row.
    ``at_most`` caps the rows added per gap, for windows whose lookback does not exceed it.
    """
    position = col(order_col)
    gap_end = lead(order_col).over(Window.partitionBy(*keys).orderBy(order_col)) - 1
    fill_end = coalesce(
        gap_end, position if through is None else greatest(position, through)
    )
    measures = [column for column in series.columns if column not in (*keys, order_col)]
    step = col("_step")
    return (
        series.withColumn(
            "_steps", least((fill_end - position).cast("int"), lit(at_most))
        )
        .withColumn("_step", explode(sequence(lit(0), "_steps")))
        .select(
            *keys,
            (position + step).alias(order_col),
            *(when(step == 0, col(name)).otherwise(0).alias(name) for name in measures),
        )
    )


def sum_by_period(
    periods: DataFrame,
    daily_df: DataFrame,
    key: str,
    start_col: str,
    open_ended_first: bool = False,
) -> DataFrame:
    """Sum the integer measures in ``daily_df`` by period and add the totals to ``periods``.

    A period runs from its ``start_col`` date until the key's next period. ``daily_df`` must have
    one row per ``key`` and ``date``. Days before a key's first period are excluded, or assigned to
    that period if ``open_ended_first`` is set. The inputs are unioned into a single timeline to
    avoid a range join.
    """
    measures = [column for column in daily_df.columns if column not in (key, "date")]
    timeline = periods.withColumn("date", col(start_col)).unionByName(
        daily_df, allowMissingColumns=True
    )
    key_window = Window.partitionBy(key)
    period_start = F.max(start_col).over(key_window.orderBy("date"))
    if open_ended_first:
        period_start = coalesce(period_start, F.min(start_col).over(key_window))
    period_window = Window.partitionBy(key, "_period")
    return (
        timeline.withColumn("_period", period_start)
        .withColumns(
            {name: zeroifnull(F.sum(name).over(period_window)) for name in measures}
        )
        .filter(isnotnull(start_col))
        .select(*periods.columns, *measures)
    )
