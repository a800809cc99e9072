"""Tests for the business rules of jobs outside the core marts, using hand-computed examples."""

import pytest

from funnelmart.functions import metrics
from funnelmart.operators import attribution, pacing, sales
from funnelmart.operators.campaigns import (
    build_campaign_versions,
    attach_version_conversions,
)
from funnelmart.operators.identity import resolve_identities
from funnelmart.operators.ingest import parse_feed
from funnelmart.operators.quality import find_id_gaps
from funnelmart.operators.reporting import detect_click_dropoffs
from funnelmart.operators.retention import forecast_ltv
from funnelmart.operators.subscriptions import compute_mrr_movements
from funnelmart.sources import raw
from tests.support import to_multiset, day, make_df


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (attribution.LINEAR, {1: 500, 2: 250, 3: 250, 4: 60, 9: 7}),
        (attribution.POSITION, {1: 500, 2: 100, 3: 400, 4: 60, 9: 7}),
    ],
)
def test_attribution_window_spans_previous_win_through_current_win_date(
    spark, model, expected
):
    touchpoints = [
        (1, "u", "2025-01-01T09:00", 1),
        (2, "u", "2025-01-02T09:00", 2),
        (2, "u", "2025-01-02T09:00", 2),
        (3, "u", "2025-01-03T09:00", 1),
        (4, "u", "2025-01-04T09:00", None),
        (5, "u", "2025-01-10T23:59", 3),
        (6, "u", "2025-01-11T00:00", 4),
        (7, "u", "2025-01-21T00:00", 5),
    ]
    wins = [
        (1, "2025-01-10", 9, "u", "Closed Won", 900),
        (2, "2025-01-10", 8, "u", "Closed Won", 100),
        (3, "2025-01-20", 9, "u", "Closed Won", 60),
        (4, "2025-01-20", 9, "untouched", "Closed Won", 7),
    ]
    credits_df = attribution.compute_touch_credits(
        make_df(spark, raw.CONVERSIONS, wins),
        make_df(spark, raw.TOUCHPOINTS, touchpoints),
    )
    rows = attribution.aggregate_monthly_credits(credits_df, model).collect()
    assert {row.campaign_id: row.credited_revenue for row in rows} == pytest.approx(
        expected
    )
    assert sum(row.credited_wins for row in rows) == pytest.approx(len(wins))


def test_mrr_movements_track_churn_and_reactivation(spark):
    events = [
        ("u", "2025-01-05", "Active", 100),
        ("u", "2025-03-05", "Churned", None),
        ("u", "2025-03-20", "Expanded", 150),
        ("u", "2025-04-05", "At Risk", 120),
        ("u", "2025-05-05", "Churned", 120),
        ("u", "2025-06-05", "Active", 80),
    ]
    movements_df = compute_mrr_movements(
        make_df(spark, raw.CRM_EVENTS.with_load_time, events)
    ).orderBy("month")
    assert [tuple(row)[1:] for row in movements_df.collect()] == [
        (0, 100, 0, 0, 0, 0, 100, 1),
        (100, 0, 0, 0, 0, 0, 100, 1),
        (100, 0, 0, 50, 0, 0, 150, 1),
        (150, 0, 0, 0, 30, 0, 120, 1),
        (120, 0, 0, 0, 0, 120, 0, 0),
        (0, 0, 80, 0, 0, 0, 80, 1),
    ]


def test_recognizes_one_twelfth_of_annual_value_per_contract_month(spark):
    wins_df = make_df(
        spark, raw.CONVERSIONS, [(1, "2024-11-20", 7, "u", "Closed Won", 1200)]
    )
    terms = {"conversion_id": 1, "contract_start_date": "2024-12-31"}
    opportunities = [
        {"opportunity_id": n, "contract_months": n, **terms} for n in (2, 36)
    ]
    contracts_df = sales.build_won_contracts(
        wins_df, make_df(spark, raw.OPPORTUNITIES, opportunities)
    )
    assert to_multiset(sales.recognize_revenue(contracts_df)) == to_multiset(
        [(day("2024-12-01"), 7, 1, 1200, 1, 100), (day("2025-01-01"), 7, 0, 0, 1, 100)]
    )


def test_ltv_forecast_projects_recent_cohorts_from_older_ones_excluding_last_month(
    spark,
):
    rows = [(1, "2025-01-05", 7, user, "MQL") for user in "ab"] + [
        (2, "2025-02-05", 7, "c")
    ]
    rows += [(3, "2025-02-09", 7, "a", "Closed Won", 90)]
    rows += [(4, "2025-03-01", 7, "c", "Closed Won", 5)]
    campaigns_df = make_df(spark, "campaign_id bigint, channel string", [])
    forecast_df = forecast_ltv(make_df(spark, raw.CONVERSIONS, rows), campaigns_df)
    assert [
        row[2:] for row in forecast_df.orderBy("cohort_month", "age_month").collect()
    ] == [
        *[(0, 2, True, 0, 0), (1, 2, True, 90, 45), (2, 2, False, 0, 45)],
        *[(0, 1, True, 0, 0), (1, 1, False, 45, 45), (2, 1, False, 0, 45)],
    ]


def make_spend_reports(spark, channel, spend_by_date):
    rows = [
        {"date": date, "campaign_id": 1, "channel": channel, "spend": spend}
        for date, spend in spend_by_date.items()
    ]
    return make_df(spark, raw.SPEND_REPORTS, rows)


def test_assigns_spend_to_latest_due_milestone_and_early_spend_to_first(spark):
    milestones_df = make_df(
        spark, raw.MILESTONES, [(1, 1, "2025-01-10", 100), (2, 1, "2025-02-10", 200)]
    )
    reports_df = make_spend_reports(
        spark, "Events", {"2025-01-01": 40, "2025-02-09": 100, "2025-02-10": 1}
    )
    assert to_multiset(
        pacing.compute_milestone_pacing(milestones_df, reports_df)
    ) == to_multiset(
        [
            (1, day("2025-01-10"), 1, 100, 140, 100, 140, metrics.ON_PACE_BURSTY),
            (1, day("2025-02-10"), 1, 200, 1, 300, 141, metrics.UNDERPACING),
        ]
    )


def test_weekday_pacing_weights_only_mondays_for_monday_only_spend(spark):
    reports_df = make_spend_reports(
        spark, "Ads", {"2025-01-06": 50, "2025-02-02": 0, "2025-02-16": 50}
    )
    budgets_df = make_df(spark, raw.BUDGETS, [("2025-02-01", 1, None, 100.01)])
    pacing_df = pacing.compute_weekday_weighted_pacing(reports_df, budgets_df)
    assert to_multiset(
        pacing_df.select("date", "expected_share", "weighted_target")
    ) == to_multiset(
        [
            (day("2025-01-06"), 6 / 31, 0),
            (day("2025-02-02"), 0, 0),
            (day("2025-02-16"), 0.5, 50.01),
        ]
    )


def test_dropoff_alert_fires_only_when_margin_is_exceeded(spark):
    daily_sessions = [
        ("2025-01-01", 1, 70),
        ("2025-01-29", 1, 45),
        ("2025-01-01", 2, 70),
    ]
    daily_sessions += [
        ("2025-01-29", 2, 44),
        ("2025-01-01", 3, 70),
        ("2025-01-30", 3, 0),
    ]
    rows = [
        {"date": d, "campaign_id": c, "clicks": 100, "sessions": s}
        for d, c, s in daily_sessions
    ]
    alerts_df = detect_click_dropoffs(make_df(spark, raw.SPEND_REPORTS, rows))
    assert to_multiset(alerts_df) == to_multiset(
        [(day("2025-01-29"), 2, 100, 56, 0.56, 100, 0.3)]
    )


def test_conversions_join_to_campaign_version_valid_on_conversion_date(spark):
    labels = [
        ("2025-01-02", 1, "Email"),
        ("2025-01-05", 1, "Email"),
        ("2025-01-08", 1, None),
    ]
    versions_df = build_campaign_versions(
        make_df(spark, raw.SPEND_REPORTS.with_load_time, labels)
    )
    wins = [(n, f"2025-01-0{n}", 1, "u", "Closed Won", n) for n in (1, 2, 7, 8)]
    assert to_multiset(
        attach_version_conversions(versions_df, make_df(spark, raw.CONVERSIONS, wins))
    ) == to_multiset(
        [
            (1, 1, "Email", None, day("2025-01-02"), day("2025-01-08"), False, 2, 9),
            (1, 2, None, None, day("2025-01-08"), None, True, 1, 8),
        ]
    )


def test_links_users_by_email_or_device_but_not_across_identifier_types(spark):
    # The email addresses and device IDs are synthetic.
    contacts = [
        (1, "c", " Kim@firm.example", None),
        (2, "b", "kim@firm.example", "laptop"),
        (3, "a", "", "laptop "),
        (4, "d", "laptop", "LAPTOP"),
        (5, None, "laptop", "laptop"),
    ]
    conversions_df = make_df(spark, raw.CONVERSIONS, [{"user_id": "e"}])
    assert to_multiset(
        resolve_identities(make_df(spark, raw.CONTACTS, contacts), conversions_df)
    ) == to_multiset(
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)]
    )


def test_feed_reject_reason_is_first_invalid_field(spark):
    # The invalid values are synthetic.
    reasons_by_line = {
        (" 007 ", "2024-02-29", "", " -1.5"): None,
        ("9223372036854775808", "", "x", "x"): "conversion_id",
        ("7\n", "2024-02-29", "1", "1"): "conversion_id",
        ("7", "2025-02-29", "x", "x"): "conversion_date",
        ("7", "2024-02-29", "１", "x"): "campaign_id",
        ("7", "2024-02-29", "1", "NaN"): "revenue",
    }
    rows = [
        (feed_id, None, *line[:3], None, None, line[3])
        for feed_id, line in enumerate(reasons_by_line)
    ]
    parsed_rows = (
        parse_feed(make_df(spark, raw.CONVERSION_FEED, rows))
        .orderBy("feed_id")
        .collect()
    )
    assert [row.reject_reason for row in parsed_rows] == list(reasons_by_line.values())
    assert tuple(parsed_rows[0])[2:8] == (7, day("2024-02-29"), None, None, None, -1.5)


@pytest.mark.parametrize("lowest", [-(2**63), 2**63 - 10**12 - 1])
def test_finds_large_id_gaps_at_bigint_bounds(spark, lowest):
    ids = [(lowest + offset,) for offset in (0, 1, 1, 3, 10**12)] + [(None,)]
    assert to_multiset(
        find_id_gaps(make_df(spark, "id bigint", ids), "id")
    ) == to_multiset(
        [(lowest + 2, lowest + 2, 1), (lowest + 4, lowest + 10**12 - 1, 10**12 - 4)]
    )
