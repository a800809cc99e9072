"""Test that sketch-based estimates stay within their error bounds of the exact values."""

import datetime as dt
from itertools import combinations, groupby

import pytest

from funnelmart.jobs import load_expected_sql
from funnelmart.plans import dashboards
from tests.support import run_sql


@pytest.fixture(params=["large_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def visitors(tables):
    """Map each (channel, date) to its user IDs, with one entry per touchpoint."""
    rows = run_sql(
        f"""SELECT channel, touched_at::DATE AS date, list(user_id) AS users
            FROM event_touchpoints_raw JOIN ({load_expected_sql("dim_campaigns")}) USING (campaign_id)
            WHERE channel IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""",
        tables,
    )
    return {(row["channel"], row["date"]): row["users"] for row in rows.to_pylist()}


def approx_user_count(users, relative_to=None):
    return pytest.approx(len(users), abs=max(2, 0.05 * len(relative_to or users)))


def test_approx_channel_reach_is_within_tolerance(spark, tables, visitors):
    rows = dashboards.approx_channel_reach(spark, tables).collect()
    assert sorted((row.channel, row.date) for row in rows) == sorted(visitors)
    for channel, date, touch_count, daily_reach, trailing_reach in rows:
        daily_users = [
            visitors.get((channel, date - dt.timedelta(lag)), []) for lag in range(28)
        ]
        assert (touch_count, daily_reach) == (
            len(daily_users[0]),
            approx_user_count(set(daily_users[0])),
        )
        assert trailing_reach == approx_user_count(set().union(*daily_users))
        assert min(daily_reach, trailing_reach) >= 1


def test_approx_channel_overlap_is_within_tolerance(spark, tables, visitors):
    audiences = {}
    for (channel, _), users in visitors.items():
        audiences.setdefault(channel, set()).update(users)
    rows = sorted(dashboards.approx_channel_overlap(spark, tables).collect())
    assert [tuple(row)[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for channel_a, channel_b, *estimates in rows:
        a, b = audiences[channel_a], audiences[channel_b]
        assert estimates == [
            approx_user_count(a),
            approx_user_count(b),
            approx_user_count(a | b),
            approx_user_count(a & b, relative_to=a | b),
        ]
        assert 0 <= estimates[3] <= min(estimates[:2])


def test_approx_cac_quantiles_are_within_rank_error(spark, tables):
    groups = run_sql(
        f"""SELECT channel, date_trunc('quarter', date)::DATE AS quarter,
                   list(cac ORDER BY cac) AS costs
            FROM ({load_expected_sql("marketing_performance")})
            WHERE date IS NOT NULL AND cac IS NOT NULL GROUP BY ALL""",
        tables,
    )
    costs = {
        (row["channel"], row["quarter"]): row["costs"] for row in groups.to_pylist()
    }
    result_df = dashboards.approx_cac_quantiles(spark, tables)
    rows = result_df.orderBy("channel", "quarter_start", "percentile").collect()
    assert [row.percentile for row in rows] == [10, 50, 90, 99] * len(costs)
    for group_key, group_rows in groupby(
        rows, lambda row: (row.channel, row.quarter_start)
    ):
        values, group_rows = costs[group_key], list(group_rows)
        size = len(values)
        outlier_count = sum(value >= 50_000 for value in values)
        assert [row.approx_cac for row in group_rows] == sorted(
            row.approx_cac for row in group_rows
        )
        for row in group_rows:
            assert (row.campaign_days, row.outlier_days) == (size, outlier_count)
            ranks = [
                rank for rank, value in enumerate(values, 1) if value == row.approx_cac
            ]
            target_rank = size * row.percentile / 100
            assert min(abs(rank - target_rank) for rank in ranks) <= size / 100 + 1
