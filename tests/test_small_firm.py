"""Test the reporting jobs against hand-computed results for a small synthetic dataset."""

import datetime as dt

import pytest

from funnelmart.functions import metrics
from funnelmart.jobs import discover_jobs
from funnelmart.sources import raw
from tests.support import run_in_threads, to_multiset, day, append_raw_file

JAN, JAN_30, FEB, MAR = map(
    day, ["2025-01-01", "2025-01-30", "2025-02-01", "2025-03-01"]
)
MAR_2 = day("2025-03-02")
ADS = "Google Ads"
WON = "Closed Won"
FIRM = "firm.example"

TABLES = [
    (
        raw.SPEND_REPORTS.with_load_time,
        [
            (JAN_30, 1, ADS, None, 100, 10, 40, 8, "2025-01-31"),
            (JAN_30, 1, ADS, None, 100, 10, 40, 8, "2025-02-05"),
            (FEB, 1, ADS, None, None, None, -10, 4, "2025-02-02"),
            (JAN_30, 2, "Email", None, None, 5, None, 5, "2025-01-31"),
            (None, 2, "Email", None, None, None, None, None, "2025-03-01"),
        ],
    ),
    (
        raw.CONVERSIONS.with_load_time,
        [
            (1, JAN_30, 1, "ann", "MQL"),
            (2, JAN_30, 1, "bob", WON, 60),
            (3, MAR_2, 1, "ann", WON, 100),
            (4, FEB, 1, "cy", "MQL"),
            (4, FEB, 9, None, "mql", 5),
        ],
    ),
    (raw.BUDGETS, [(JAN, 1, None, 31), (MAR, 1, None, 50), (FEB, 3, "Events", None)]),
    (
        raw.CRM_EVENTS.with_load_time,
        [
            ("ann", JAN, "Active", 100),
            ("ann", FEB, "At Risk", 80),
            ("bob", JAN_30, "Active", 50),
            ("bob", MAR, "Churned"),
            ("cy", JAN, "Active Free Tier"),
            (None, JAN, "Active", 1),
        ],
    ),
    (
        raw.TOUCHPOINTS,
        [
            (1, "ann", "2025-01-01T09:00", 2),
            (2, "ann", "2025-01-02T09:00", 1),
            *[(3, "ann", "2025-02-15T09:00", 2)] * 2,
            (4, "cy", "2025-01-03T09:00"),
        ],
    ),
    (
        raw.CONTACTS,
        [
            (1, "ann", None, "laptop", FIRM, "2025-01-01"),
            (2, "bob", None, None, " FIRM.example", "2025-01-01"),
            (3, "cy", None, "laptop", "other.example", "2025-01-01"),
        ],
    ),
    (
        raw.OPPORTUNITIES,
        [
            (1, "ann", 1, "2025-02-20", MAR_2, WON, 90, "Small", 80, 3),
            (2, "bob", 1, JAN, JAN_30, "Closed Lost", 10, "Small", 20),
            (3, "bob", 1, MAR, None, "Proposal", 40, "Small"),
            (4, "ann", None, MAR, FEB, WON, 90, None, None, 3),
        ],
    ),
    (
        raw.LOGINS,
        [
            *[("ann", "2025-01-02T08:00"), ("ann", "2025-01-03T08:00")] * 2,
            ("bob", "2025-02-10T08:00"),
            ("cy", "2025-01-11T23:00"),
        ],
    ),
]

JANUARY_ADS_METRICS = (80, 200, 20, 16, 4, 2, 2, 120, 10, 25, 40, 40, 1.5)
FEBRUARY_ADS_METRICS = (-10, 0, 0, 4, 1, 1, 0, 0, None, 25, -10, None, 0)
EMAIL_METRICS = (0, 0, 5, 5, 0, 0, 0, 0, None, 0, None, None, None)
AD_SPEND = [80, 0, -10, *[0] * 55]


def expected_adstock(day_index, window_days):
    return sum(
        0.6**lag * AD_SPEND[day_index - lag]
        for lag in range(min(window_days, day_index + 1))
    )


def outcomes(table, row_count, **failures):
    return [
        (table.name, check, column, failure_count, row_count, not failure_count)
        for check, failures_by_column in failures.items()
        for column, failure_count in failures_by_column.items()
    ]


EXPECTED = {
    "stg_marketing_performance": [
        *[(JAN_30, 1, ADS, None, 100, 10, 40, 8, True)] * 2,
        (FEB, 1, ADS, None, 0, 0, -10, 4, True),
        (JAN_30, 2, "Email", None, 0, 5, 0, 5, False),
    ],
    "stg_crm_events": [
        ("ann", JAN, "Active", 100, True, "Unknown"),
        ("ann", FEB, "At Risk", 80, True, "Unknown"),
        ("bob", JAN_30, "Active", 50, True, "Unknown"),
        ("bob", MAR, "Churned", 0, True, "Lost"),
        ("cy", JAN, "Active Free Tier", 0, False, "Free"),
    ],
    "source_schema_tests": [
        *outcomes(
            raw.SPEND_REPORTS,
            5,
            not_null={"date": 1, "campaign_id": 0},
            unique={"date,campaign_id": 1},
            accepted_values={"channel": 0},
        ),
        *outcomes(
            raw.CONVERSIONS,
            5,
            not_null={"conversion_id": 0, "conversion_date": 0},
            unique={"conversion_id": 1},
            accepted_values={"conversion_type": 1},
            relationship={"campaign_id": 1},
            consistent={"revenue": 1},
        ),
        *outcomes(
            raw.CRM_EVENTS,
            6,
            not_null={"user_id": 1, "status_change_date": 0},
            accepted_values={"customer_status": 0},
            consistent={"monthly_recurring_revenue": 0},
        ),
        *outcomes(raw.BUDGETS, 3, relationship={"campaign_id": 1}),
    ],
    "revenue_reconciliation": [
        (JAN, 1, 60, 0, 0, 60, 120),
        (MAR, 1, 100, 1, 100, 0, 0),
    ],
    "spend_reconciliation": [
        (JAN, ADS, 2, 80, 80, 0, 0, 0, 0, 0, 0, 1, 40),
        (FEB, ADS, 1, -10, -10, -10, 0, 0, 1, 1, 0, 0, 0),
        (JAN, "Email", 1, None, 0, 0, 1, 0, 1, 0, 0, 0, 0),
        (None, "Email", 1, None, 0, 0, 1, 0, 1, 1, 1, 0, 0),
    ],
    "campaign_catalog": [
        (1, ADS, 3, 4, 2, 1, 3, JAN, MAR_2),
        (2, "Email", 2, 0, 0, 3, 0, JAN, day("2025-02-15")),
        (3, "Events", 0, 0, 1, 0, 0, FEB, FEB),
        (9, None, 0, 1, 0, 0, 0, FEB, FEB),
    ],
    "campaign_day_grid": [
        (1, JAN_30, 1, 2, False, 200, 20, 80, 16),
        (1, day("2025-01-31"), 2, 0, True, 0, 0, 0, 0),
        (1, FEB, 3, 1, False, 0, 0, -10, 4),
        (2, JAN_30, 1, 1, False, 0, 5, 0, 5),
    ],
    "channel_scorecard": [
        ("month_channel", JAN, ADS, *JANUARY_ADS_METRICS),
        ("month_channel", FEB, ADS, *FEBRUARY_ADS_METRICS),
        ("month_channel", JAN, "Email", *EMAIL_METRICS),
        ("month", JAN, None, 80, 200, 25, 21, 4, 2, 2, 120, 10, 400 / 21, 40, 40, 1.5),
        ("month", FEB, None, *FEBRUARY_ADS_METRICS),
        (
            "channel",
            None,
            ADS,
            70,
            200,
            20,
            20,
            5,
            3,
            2,
            120,
            10,
            25,
            70 / 3,
            35,
            12 / 7,
        ),
        ("channel", None, "Email", *EMAIL_METRICS),
        (
            "total",
            None,
            None,
            70,
            200,
            25,
            25,
            5,
            3,
            2,
            120,
            10,
            20,
            70 / 3,
            35,
            12 / 7,
        ),
    ],
    "campaign_leaderboard": [(JAN, ADS, 1, 1, 80, 120, 2, 1.5, 1)],
    "trailing_campaign_efficiency": [
        (JAN_30, 1, 80 / 7, 80, 1, 60, 80, 0.75),
        (FEB, 1, 10, 70, 1, 60, 70, 6 / 7),
        (JAN_30, 2, 0, 0, 0, 0, None, None),
    ],
    "budget_month_grid": [
        (JAN, 1, 1, 1, True, 31, 31),
        (FEB, 1, 1, 2, False, 0, 31),
        (MAR, 1, 1, 3, True, 50, 81),
        *((month, 3, 1, month.month, False, 0, 0) for month in (JAN, FEB, MAR)),
    ],
    "budget_month_close": [
        (JAN, 1, 31, 80, 1, 80, -49, 8000 / 31, "over"),
        (FEB, 1, None, -10, 1, -280, None, None, "unbudgeted"),
        (MAR, 1, 50, 0, 0, 0, 50, 0, "unused"),
        (JAN, 2, None, 0, 1, 0, None, None, "unbudgeted"),
        (FEB, 3, None, 0, 0, 0, None, None, "unbudgeted"),
    ],
    "pacing_alert_episodes": [
        (1, JAN_30, JAN_30, 1, metrics.OVERPACING, 50, 50),
        (1, FEB, FEB, 1, metrics.UNDERPACING, 10, -10),
    ],
    "user_lifecycle": [
        (1, "ann", JAN_30, "MQL", 0, JAN_30, JAN, 1, "MQL", 0),
        (2, "bob", JAN_30, WON, 60, JAN_30, JAN, 1, WON, 0),
        (3, "ann", MAR_2, WON, 100, JAN_30, JAN, 1, "MQL", 2),
        (4, "cy", FEB, "MQL", 0, FEB, FEB, 1, "MQL", 0),
    ],
    "funnel_velocity": [
        (JAN, "MQL", WON, 1, 1, 1, 31, 31),
        (FEB, "MQL", WON, 1, 0, 0, None, None),
        *((month, "MQL", "Demo Request", 1, 0, 0, None, None) for month in (JAN, FEB)),
        *((month, "MQL", "Trial Sign-up", 1, 0, 0, None, None) for month in (JAN, FEB)),
    ],
    "ltv_cac_payback": [
        (JAN, ADS, 2, 2, 160, 80, 40, 80, 2, 2),
        (FEB, ADS, 1, 0, 0, -10, None, None, 0, None),
    ],
    "channel_ltv_curves": [
        (ADS, 0, 3, 3, 60, 20),
        (ADS, 1, 3, 0, 60, 20),
        (ADS, 2, 2, 1, 160, 80),
    ],
    "cohort_login_retention": [
        (JAN, ADS, 0, 2, 1, 2, 50),
        (JAN, ADS, 1, 2, 1, 1, 50),
        (FEB, ADS, 0, 1, 0, 0, 0),
    ],
    "approx_cohort_retention": [
        (JAN, 0, 2, 2, 2, 100),
        (JAN, 2, 1, 2, 1, 50),
        (FEB, 0, 1, 1, 1, 100),
    ],
    "cohort_ltv_resolved": [
        (JAN, 1, ADS, 0, 2, 2, 100, 60, 60, 1, 60, 30, 30),
        (JAN, 1, ADS, 1, 2, 1, 50, 0, 0, 0, 60, 30, 30),
        (JAN, 1, ADS, 2, 2, 1, 50, 100, 100, 1, 160, 80, 80),
    ],
    "cohort_crm_retention": [
        (JAN, 0, 2, 150, 2, 150, 100, 100),
        (JAN, 1, 2, 150, 2, 130, 100, 260 / 3),
        (JAN, 2, 2, 150, 1, 80, 50, 160 / 3),
    ],
    "crm_status_transitions": [
        ("Active", "At Risk", 1, 1, 0.5, 31, -20),
        ("Active", "Churned", 1, 1, 0.5, 30, -50),
    ],
    "opportunity_velocity": [
        (ADS, "Small", 3, 1, 1, 1, 40, 0.5, 90, 10, 50, 4.5),
        (None, None, 1, 1, 0, 0, 0, 1, 90, None, None, None),
    ],
    "attribution_comparison": [
        (ADS, 70, 160, 280 / 3, 80, 16 / 7, 4 / 3, 8 / 7),
        ("Email", 0, 0, 200 / 3, 80, None, None, None),
    ],
    "account_attribution": [(FIRM, 1, 0.5, 30), (FIRM, 2, 1.5, 130)],
    "adstock_long_window": [
        (
            1,
            ADS,
            JAN_30 + dt.timedelta(i),
            spend,
            expected_adstock(i, 28),
            expected_adstock(i, 56),
        )
        for i, spend in enumerate(AD_SPEND)
    ],
    "account_overview": [
        (FIRM, 2, 3, 2, 4, 160, 1, 40, 80, 80, 1),
        ("other.example", 1, 1, None, 1, 0, 0, 0, 0, 0, 0),
    ],
    "crm_deal_matching": [
        (1, 3, "matched", 90, 100, 10),
        (4, 3, "duplicate", 90, 100, None),
        (None, 2, "marketing_only", None, 60, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("small_firm")
    jobs = discover_jobs()
    for table, rows in TABLES:
        append_raw_file(input_dir, table, rows)
    return run_in_threads(lambda name: jobs[name](spark, input_dir).collect(), EXPECTED)


def to_rounded_multiset(rows):
    return to_multiset(
        [round(v, 9) if isinstance(v, float) else v for v in row] for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert to_rounded_multiset(results[name].result()) == to_rounded_multiset(
        EXPECTED[name]
    )
