"""Test column expressions against exact reference values computed in Python."""

import bisect
import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, sequence

from funnelmart.functions import dates, money
from funnelmart.functions.columns import (
    ascii_lower,
    blank_to_null,
    array_ceiling_search,
)
from funnelmart.functions.response import hill
from tests.support import to_multiset, day, make_df


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return (magnitude if value >= 0 else -magnitude) / 10**places


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_rounds_half_away_from_zero(spark, places):
    rng = random.Random(places)
    pairs = []
    for _ in range(3000):
        factor = rng.randrange(1, 10 ** rng.randrange(1, 6))
        tie_numerator = (2 * rng.randrange(10 ** rng.randrange(6)) + 1) * factor
        sign, divisor = rng.choice([1, -1]), rng.choice([2, -2]) * factor * 10**places
        pairs += [(sign * (tie_numerator + offset), divisor) for offset in (-1, 0, 1)]
    df = make_df(spark, "n bigint, d bigint", pairs)
    for n, d, ratio in df.withColumn(
        "ratio", money.rounded_ratio("n", "d", places)
    ).collect():
        assert repr(ratio) == repr(round_half_away_from_zero(Fraction(n, d), places))


def test_rounded_ratio_is_null_for_null_operand_or_zero_divisor(spark):
    df = make_df(spark, "n bigint, d bigint", [(1, 0), (None, 1), (1, None)])
    assert to_multiset(df.select(money.rounded_ratio("n", "d", 2))) == to_multiset(
        [(None,)] * 3
    )


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    amounts_df = make_df(
        spark, "amount double", [(0.1,), (0.2,), (1e12,), (None,), (-1e12,)] * 100
    )
    for num_partitions in (1, 7):
        assert (
            amounts_df.repartition(num_partitions)
            .agg(money.money_sum("amount"))
            .first()[0]
            == 30.0
        )
    assert amounts_df.limit(0).agg(money.money_sum("amount")).first()[0] == 0.0


def test_array_ceiling_search_matches_bisect(spark):
    cases = [(size, value) for size in range(1, 18) for value in range(-1, 2 * size)]
    evens = sequence(lit(0), 2 * col("size") - 2, lit(2))
    df = make_df(spark, "size bigint, value bigint", cases)
    for size, value, actual in df.select(
        "*", array_ceiling_search(evens, col("value"))
    ).collect():
        values = [*range(0, 2 * size, 2), None]
        assert actual == values[bisect.bisect_left(values, value, hi=size)]


def test_month_number_round_trips_and_cohort_age_counts_calendar_months(spark):
    date_strings = ["0001-01-01", "2024-01-31", "2024-02-01", "9999-12-31"]
    df = make_df(spark, "date date", zip(date_strings)).select(
        "date",
        dates.month_from_number(dates.month_number("date")),
        dates.cohort_age_month("date", lit(day("2024-01-01"))),
    )
    for date, month, age in df.collect():
        assert (month, age) == (
            date.replace(day=1),
            (date.year - 2024) * 12 + date.month - 1,
        )


def test_calendar_features_start_the_week_on_sunday(spark):
    sunday_df = make_df(spark, "date date", [("2025-06-01",)])
    features = sunday_df.withColumns(dates.calendar_features("date")).first()
    assert (features.day_of_week, features.month, features.quarter) == (1, 6, 2)
    assert features.split_date == (day("2025-06-01") - dt.date(1970, 1, 1)).days


def test_text_normalization_only_trims_spaces_and_lowercases_ascii(spark):
    text_df = make_df(spark, "text string", [(" AbÉ ",), ("\tA",), ("  ",), (None,)])
    cleaned_df = text_df.select(ascii_lower(blank_to_null("text")))
    assert to_multiset(cleaned_df) == to_multiset(
        [("abÉ",), ("\ta",), (None,), (None,)]
    )


def test_hill_returns_one_half_at_half_saturation(spark):
    points_df = make_df(
        spark, "spend double, half double", [(0, None), (10, 10), (30, 10)]
    )
    assert [
        row[0] for row in points_df.select(hill("spend", "half", 2)).collect()
    ] == pytest.approx([0, 0.5, 0.9])
