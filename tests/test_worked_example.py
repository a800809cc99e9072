"""Test the four marts against a small dataset with hand-calculated expected results."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from funnelmart.config import DEFAULT_CONFIG, Funnel, MixChannel, PacingBand
from funnelmart.functions import metrics
from funnelmart.operators.campaigns import dim_campaigns
from funnelmart.operators.cohorts import (
    cohort_ltv_matrix,
    compute_cohort_sizes,
    compute_user_acquisition,
)
from funnelmart.operators.mix import mmm_features
from funnelmart.operators.pacing import budget_pacing
from funnelmart.operators.performance import marketing_performance
from funnelmart.sources.raw import BUDGETS, CONVERSIONS, SPEND_REPORTS
from tests.support import to_multiset, day, make_df

JAN_1, JAN_2, JAN_4, FEB_1 = map(
    day, ["2025-01-01", "2025-01-02", "2025-01-04", "2025-02-01"]
)


@pytest.fixture
def reports(spark):
    rows = [
        (JAN_1, 101, "LinkedIn Ads", "linkedin / cpc", 1000, 50, 100, 40),
        (JAN_2, 101, "LinkedIn Ads", "linkedin / cpc", 2000, None, 200, 10),
        (JAN_4, 101, "LinkedIn Ads", "linkedin / cpc", 0, 0, 30, None),
        (FEB_1, 101, "LinkedIn Ads", "linkedin / cpc", 500, 20, 50, 25),
        (JAN_2, 102, "Google Ads", "google / cpc", 400, 8, 80, 8),
        (JAN_1, 104, "Email", "outreach / email", None, 30, None, 20),
        (JAN_1, 105, "Events", "events / webinar", None, 10, 0, 5),
    ]
    return make_df(spark, SPEND_REPORTS, rows)


@pytest.fixture
def conversions(spark):
    rows = [
        (1, JAN_1, 101, "U1", "MQL", None),
        (2, JAN_1, 101, "U2", "Closed Won", 1000),
        (3, JAN_1, 105, "U2", "Closed Won", 500),
        (4, JAN_1, 104, "U3", "Closed Won", 700),
        (5, "2025-03-15", 102, "U1", "Closed Won", 3000),
        (6, JAN_2, 101, "U1", "Demo Request", 40),
    ]
    return make_df(spark, CONVERSIONS, rows)


@pytest.fixture
def budgets(spark):
    rows = [(JAN_1, 101, None, 3100), (FEB_1, 101, None, 2800), (JAN_1, 105, None, 0)]
    return make_df(spark, BUDGETS, rows)


def test_marketing_performance_metrics(reports, conversions):
    performance_df = marketing_performance(reports, conversions)
    total_columns = ["total_conversions", "attributed_revenue", "click_dropoff_volume"]
    ratio_columns = performance_df.columns[-8:]
    assert to_multiset(
        performance_df.select("date", "campaign_id", *total_columns, *ratio_columns)
    ) == to_multiset(
        [
            (JAN_1, 101, 2, 1000, 10, 5, 2, 5, 100, None, 100, 100, 10),
            (JAN_2, 101, 1, 0, 0, None, None, 10, None, 200, 150, None, 0),
            (JAN_4, 101, 0, 0, 0, None, None, None, None, None, 110, None, 0),
            (FEB_1, 101, 0, 0, 0, 4, 2.5, 0, None, None, 95, None, 0),
            (JAN_2, 102, 0, 0, 0, 2, 10, 0, None, None, 80, None, 0),
            (JAN_1, 104, 1, 700, 10, None, 0, 5, None, None, 0, None, None),
            (JAN_1, 105, 1, 500, 5, None, 0, 20, None, None, 0, 0, None),
        ]
    )


def test_pacing_uses_budget_for_each_month(reports, budgets):
    pacing_df = budget_pacing(reports, budgets).select(
        "date",
        "campaign_id",
        "cumulative_mtd_spend",
        "target_linear_mtd_spend",
        "monthly_budget_burn_pct",
        "budget_variance_amount",
        "pacing_status_alert",
    )
    assert to_multiset(pacing_df) == to_multiset(
        [
            (JAN_1, 101, 100, 100, 3.23, 0, "OPTIMAL"),
            (JAN_2, 101, 300, 200, 9.68, 100, "OVERPACING (High Burn)"),
            (JAN_4, 101, 330, 400, 10.65, -70, "UNDERPACING (Stalled)"),
            (FEB_1, 101, 50, 100, 1.79, -50, "UNDERPACING (Stalled)"),
            (JAN_2, 102, 80, 0, 0, 80, "OVERPACING (High Burn)"),
            (JAN_1, 104, 0, 0, 0, 0, "N/A (Zero-Cost Channel)"),
            (JAN_1, 105, 0, 0, 0, 0, "OPTIMAL (Bursty Channel)"),
        ]
    )


def test_pacing_band_bounds_are_inclusive_in_leap_year(spark):
    expected = {
        849.99: metrics.UNDERPACING,
        850.0: metrics.ON_PACE,
        1150.0: metrics.ON_PACE,
        1150.01: metrics.OVERPACING,
    }
    spend_rows = [
        {"date": "2024-02-10", "campaign_id": i, "spend": spend}
        for i, spend in enumerate(expected)
    ]
    budget_rows = [("2024-02-01", i, None, 2900) for i in range(len(expected))]
    pacing_df = budget_pacing(
        make_df(spark, SPEND_REPORTS, spend_rows), make_df(spark, BUDGETS, budget_rows)
    )
    assert (
        dict(pacing_df.select("daily_actual_spend", "pacing_status_alert").collect())
        == expected
    )


def test_mmm_adstock_lags_skip_missing_dates(reports, conversions):
    features_df = mmm_features(marketing_performance(reports, conversions)).select(
        "date",
        "adstock_spend_linkedin",
        "adstock_spend_google",
        "spend_email",
        "total_revenue",
    )
    assert to_multiset(features_df) == to_multiset(
        [
            (JAN_1, 100, 0, 0, 2200),
            (JAN_2, 270, 80, 0, 0),
            (JAN_4, 219, 48, 0, 0),
            (FEB_1, 169, 28.8, 0, 0),
        ]
    )


def test_cohorts_omit_inactive_months_and_break_ties_by_id(reports, conversions):
    assert to_multiset(
        cohort_ltv_matrix(conversions, dim_campaigns(reports))
    ) == to_multiset(
        [
            (JAN_1, 101, "LinkedIn Ads", 0, 2, 2, 100, 1540, 1500, 2, 1540, 770, 750),
            (JAN_1, 101, "LinkedIn Ads", 2, 2, 1, 50, 3000, 3000, 1, 4540, 2270, 2250),
            (JAN_1, 104, "Email", 0, 1, 1, 100, 700, 700, 1, 700, 700, 700),
        ]
    )
    cohort_sizes_df = compute_cohort_sizes(compute_user_acquisition(conversions))
    assert to_multiset(cohort_sizes_df) == to_multiset(
        [(JAN_1, 101, 2), (JAN_1, 104, 1)]
    )


def test_dim_campaigns_takes_max_of_each_attribute(spark):
    conflicting_df = make_df(
        spark, SPEND_REPORTS, [(JAN_1, 1, "Email", "z"), (None, 1, "Events", "a")]
    )
    assert to_multiset(dim_campaigns(conflicting_df)) == to_multiset(
        [(1, "Events", "z", "Zero-Cost")]
    )


def test_custom_config_overrides_channels_funnel_stages_and_pacing_band(
    reports, conversions, budgets
):
    config = replace(
        DEFAULT_CONFIG,
        zero_cost_channels=("Google Ads",),
        paid_band=PacingBand(0.5, 1.5),
        funnel=Funnel(demo="Closed Won", won="Demo Request"),
        mix_channels=(MixChannel("social", "Linked", decay=0.5, by_prefix=True),),
        adstock_lags=1,
    )
    performance_df = marketing_performance(reports, conversions, config)
    assert to_multiset(
        performance_df.filter(~col("is_paid_channel")).select("campaign_id")
    ) == to_multiset([(102,)])
    assert to_multiset(
        mmm_features(performance_df, config).filter(col("date") == JAN_2)
    ) == to_multiset([(JAN_2, 200, 2000, 40, 250)])
    alerts_df = budget_pacing(reports, budgets, config).filter("campaign_id = 101")
    assert {row.pacing_status_alert for row in alerts_df.collect()} == {metrics.ON_PACE}
