"""Test that seeded sampling has the expected proportions and is deterministic per key."""

import pytest

from funnelmart.operators.calendars import build_date_spine
from funnelmart.operators.sampling import assign_weighted_category
from funnelmart.plans import sampling
from funnelmart.sources.raw import SPEND_REPORTS
from tests.support import assert_tables_equal, to_multiset, day, run_sql


def assert_share(mask, share):
    """Assert that the count of true values is within five standard deviations of its expectation."""
    assert (
        abs(mask.sum() - len(mask) * share)
        <= 5 * (len(mask) * share * (1 - share)) ** 0.5
    )


@pytest.fixture(params=["large_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_categories_match_weights_and_draw_ranges(spark, tables):
    categories_df = sampling.weighted_category(spark, tables)
    expected_sql = """SELECT user_id, count(*) AS conversions FROM conversion_raw
                 WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert_tables_equal(
        categories_df.select("user_id", "conversions"), run_sql(expected_sql, tables)
    )
    users_pdf = categories_df.toPandas()
    for category, low, high in [
        ("a", 0, 0.35),
        ("b", 0.35, 0.65),
        ("c", 0.65, 0.9),
        ("d", 0.9, 1),
    ]:
        assert (
            users_pdf.draw.between(low, high, inclusive="left")
            == (users_pdf.category == category)
        ).all()
        assert_share(users_pdf.category == category, high - low)
    assert (users_pdf.is_holdout == (users_pdf.category == "d")).all()


def test_draws_depend_only_on_key_and_seed(spark):
    def get_assignments(df, seed):
        return to_multiset(
            assign_weighted_category(df, ["id"], {"x": 0.5, "y": 0.5}, seed).where(
                "id < 50"
            )
        )

    assert get_assignments(spark.range(50), 1) == get_assignments(
        spark.range(500).repartition(7), 1
    )
    assert not get_assignments(spark.range(50), 1) & get_assignments(spark.range(50), 2)


def test_weights_must_sum_to_one(spark):
    with pytest.raises(ValueError, match="add up to 1"):
        assign_weighted_category(spark.range(1), ["id"], {"x": 0.5, "y": 0.4})


def test_inject_nulls_masks_columns_independently_per_campaign_day(spark, tables):
    masked_df = sampling.inject_nulls(spark, tables)
    unchanged_columns = ["date", "campaign_id", "clicks", "sessions"]
    assert_tables_equal(
        masked_df.select(unchanged_columns),
        SPEND_REPORTS.read(spark, tables).select(unchanged_columns),
    )
    pdf = masked_df.toArrow().to_pandas().dropna(subset=["clicks", "sessions"])
    for column in ("clicks", "sessions"):
        pdf[f"no_{column}"] = pdf[f"masked_{column}"].isna()
        assert (pdf[f"no_{column}"] | (pdf[f"masked_{column}"] == pdf[column])).all()
    daily_pdf = pdf[
        ["date", "campaign_id", "no_clicks", "no_sessions"]
    ].drop_duplicates()
    assert not daily_pdf.duplicated(["date", "campaign_id"]).any()
    assert_share(daily_pdf.no_clicks, 0.03)
    assert_share(daily_pdf.no_sessions, 0.02)
    assert_share(daily_pdf.no_clicks & daily_pdf.no_sessions, 0.03 * 0.02)


def test_date_spine_includes_start_and_end_dates(spark):
    assert build_date_spine(spark, day("2025-01-01"), day("2026-05-20")).count() == 505
    assert build_date_spine(spark, day("2025-01-02"), day("2025-01-01")).count() == 0
    months_df = build_date_spine(spark, day("2025-03-31"), day("2025-04-01"), "month")
    assert to_multiset(months_df) == to_multiset(
        [(day("2025-03-01"), 1, 3), (day("2025-04-01"), 2, 4)]
    )
