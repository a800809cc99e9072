"""Tests for budget allocation against a reference bisection solver."""

import numpy as np
import pytest

from funnelmart.operators.allocation import allocate_budget
from funnelmart.plans.budgets import budget_allocation
from tests.support import assert_tables_equal, make_df, run_sql

RETURNS_SCHEMA = "campaign_id bigint, current_spend double, current_revenue double"
RNG = np.random.default_rng(5)


def assert_optimal(allocation_df):
    pdf = allocation_df.toPandas()
    spend = pdf.current_spend
    revenue = pdf.current_revenue

    def compute_spend(marginal_return):
        return (np.sqrt(2 * revenue * spend / marginal_return) - spend).clip(
            spend / 2, 2 * spend
        )

    low, high = 1e-30, 1e30
    for _ in range(200):
        mid = (low * high) ** 0.5
        exceeds_budget = compute_spend(mid).sum() > spend.sum()
        low, high = (mid, high) if exceeds_budget else (low, mid)
    optimal_spend = compute_spend(low)
    np.testing.assert_allclose(pdf.allocated_spend, optimal_spend, rtol=1e-8)
    optimal_revenue = 2 * revenue * optimal_spend / (optimal_spend + spend)
    np.testing.assert_allclose(pdf.expected_revenue, optimal_revenue, rtol=1e-8)
    assert pdf.allocated_spend.sum() == pytest.approx(spend.sum(), rel=1e-10)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_allocation_is_optimal_for_campaigns_with_spend_and_revenue(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    allocation_df = budget_allocation(spark, folder)
    totals_sql = """
        FROM (SELECT campaign_id, round(sum(spend), 2) AS current_spend FROM marketing_perf_raw
              GROUP BY ALL)
        JOIN (SELECT campaign_id, round(sum(revenue), 2) AS current_revenue FROM conversion_raw
              WHERE conversion_type = 'Closed Won' GROUP BY ALL) USING (campaign_id)
        WHERE current_spend > 0 AND current_revenue > 0"""
    assert_tables_equal(
        allocation_df.select(allocation_df.columns[:3]), run_sql(totals_sql, folder)
    )
    assert_optimal(allocation_df)


@pytest.mark.parametrize(
    "campaigns",
    [
        pytest.param([(100, 300)], id="one campaign"),
        pytest.param([(100, 300)] * 5, id="equal campaigns"),
        pytest.param([(100, 1e6), (200, 0.01)], id="all at their limits"),
        pytest.param([(0.01, 1e9), (1e9, 0.01), (500, 500)], id="extreme returns"),
        pytest.param(
            [(1e5, 0.01), *RNG.lognormal(8, 1, (3000, 2)).round(2).tolist()],
            id="one far outlier",
        ),
    ],
)
def test_allocation_is_optimal_for_edge_cases(spark, campaigns):
    rows = [(campaign_id, *campaign) for campaign_id, campaign in enumerate(campaigns)]
    assert_optimal(allocate_budget(make_df(spark, RETURNS_SCHEMA, rows)))


def test_rejects_bounds_that_exclude_current_spend(spark):
    with pytest.raises(ValueError, match="must allow the current spend"):
        allocate_budget(make_df(spark, RETURNS_SCHEMA, []), floor=1.1)
