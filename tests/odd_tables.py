"""Small raw tables of edge cases: nulls, ties, duplicates, hot keys and boundary values.

All people, companies, addresses and malformed feed lines are synthetic test data.
"""

import datetime as dt
import random
from pathlib import Path

from funnelmart.config import DEFAULT_CONFIG, CustomerStatuses
from funnelmart.sources import raw
from tests.support import append_raw_file

FILES_PER_TABLE = 3
MARKET_DAYS = raw.build_market_days_table(
    channel.suffix for channel in DEFAULT_CONFIG.mix_channels
)

CHANNELS = [
    "LinkedIn Ads",
    "Google Ads",
    "Organic Search",
    "Email",
    "Events",
    "Email Nurture",
]
EDGE_CASE_LABELS = [
    "email",
    " Events",
    "",
    "Ärger",
    "～",
    "\U0001f4e3",
    "A > B",
    "Unknown",
]
STAGES = [
    "MQL",
    "Demo Request",
    "Trial Sign-up",
    "Closed Won",
    "Closed Won",
    "closed won",
    "",
]
STATUSES = [*CustomerStatuses(), ""]
AMOUNTS = [
    0.0,
    0.01,
    0.05,
    1.15,
    2.5,
    10.01,
    85.0,
    100.0,
    115.0,
    -0.05,
    -100.0,
    50000.0,
]
INVALID_NUMBERS = [
    "",
    " ",
    "-1",
    "+1",
    "1.0",
    "9223372036854775808",
    "１２",
    "7\n",
    "\t7",
    "NaN",
]
INVALID_DATES = [
    "2025-02-29",
    "0000-01-01",
    "2025-5-1",
    "01/05/2025",
    "2025-05-01 00:00",
    "",
]
INVALID_AMOUNTS = [
    "1.234",
    "1.",
    ".5",
    "1e3",
    "£5",
    "1,250.00",
    "1234567890123",
    "Infinity",
    '"5"',
]


class EdgeCaseGenerator(random.Random):
    """Samples low-cardinality values so that key collisions and ties are frequent."""

    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def date(self):
        start_date, num_days = self.choice(
            [(dt.date(2025, 2, 20), 120), (dt.date(2025, 5, 28), 6)]
        )
        is_early = self.random() < 0.05
        return (dt.date(2024, 2, 27) if is_early else start_date) + dt.timedelta(
            self.randrange(num_days)
        )

    def time(self):
        """Return a timestamp on a 15-minute grid, often on the night daylight saving time starts."""
        date = dt.date(2025, 3, 9) if self.random() < 0.15 else self.date()
        offset = dt.timedelta(
            minutes=15 * self.randrange(-4, 16), microseconds=self.randrange(2)
        )
        return dt.datetime.combine(date, dt.time()) + offset

    def load_time(self):
        return dt.datetime(2025, 6, 1) + dt.timedelta(
            self.choice([-40, -20, -20, -1, 0, 9])
        )

    def campaign(self):
        return self.choice([1, 1, 1, 2, 2, self.randrange(-1, 12)])

    def channel(self, campaign_id):
        default_channel = CHANNELS[(campaign_id - 1) % len(CHANNELS)]
        return (
            self.choice(CHANNELS + EDGE_CASE_LABELS)
            if self.random() < 0.04
            else self.maybe(default_channel)
        )

    def user(self):
        return (
            "hot"
            if self.random() < 0.33
            else self.choice(["", "é", *map(str, range(70))])
        )

    def amount(self):
        return self.choice([*AMOUNTS, *[self.randrange(200_000) / 100] * 6])

    def count(self):
        return self.maybe(self.choice([0, 1, 2, 8, 32, 40, 100, 3200, -1]))

    def with_copies(self, rows):
        """Return the rows shuffled with added duplicates, including many of the first row."""
        rows = [
            *rows,
            *self.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 4),
        ]
        return self.sample(rows, len(rows))


def _generate_reports(rng):
    def make_report():
        campaign_id = rng.campaign()
        labels = rng.channel(campaign_id), rng.maybe(
            rng.choice(["a / b"] * 20 + ["", "比較"])
        )
        measures = rng.count(), rng.count(), rng.maybe(rng.amount()), rng.count()
        return (
            rng.maybe(rng.date()),
            rng.maybe(campaign_id),
            *labels,
            *measures,
            rng.load_time(),
        )

    isolated_null_report = (
        "2025-01-15",
        1,
        "LinkedIn Ads",
        *[None] * 5,
        rng.load_time(),
    )
    return rng.with_copies([make_report() for _ in range(700)] + [isolated_null_report])


def _generate_conversions(rng):
    def make_conversion():
        conversion_id = rng.choice(
            [rng.randrange(400)] * 9 + [rng.randrange(-(2**50), 2**50)]
        )
        values = (
            conversion_id,
            rng.date(),
            rng.campaign() + (rng.random() < 0.05) * 50,
            rng.user(),
        )
        outcome = rng.maybe(rng.choice(STAGES)), rng.maybe(rng.amount(), 0.3)
        return *map(rng.maybe, values), *outcome, rng.load_time()

    block_boundary_rows = [
        (n, *[None] * 5, rng.load_time()) for n in (-1, 65_535, 65_536, 131_073)
    ]
    null_date_row = (401, None, 1, "undated", "Closed Won", 5.0, rng.load_time())
    return rng.with_copies(
        [make_conversion() for _ in range(500)] + [*block_boundary_rows, null_date_row]
    )


def _generate_crm_events(rng):
    def make_event():
        values = (
            rng.user(),
            rng.date(),
            rng.choice(STATUSES),
            rng.choice([0, -5, 10, 10, 25, 900]),
        )
        return *map(rng.maybe, values), rng.load_time()

    return rng.with_copies([make_event() for _ in range(400)])


def _generate_budgets(rng):
    keys = sorted(
        {(rng.date().replace(day=1), rng.randrange(-1, 15)) for _ in range(120)}
    )
    amounts = [0.0, 0.14, 310.0, 3000.01, 90000.0, -31.0]
    return [(*key, rng.channel(key[1]), rng.maybe(rng.choice(amounts))) for key in keys]


def _generate_touchpoints(rng):
    def make_touchpoint(touchpoint_id):
        campaign_id = rng.maybe(rng.campaign() + (rng.random() < 0.05) * 50)
        return (
            touchpoint_id,
            rng.maybe(rng.user()),
            rng.time(),
            campaign_id,
            None,
            rng.maybe(f"/{touchpoint_id}"),
        )

    return rng.with_copies(
        [make_touchpoint(touchpoint_id) for touchpoint_id in range(900)]
    )


def _generate_opportunities(rng):
    def make_opportunity(opportunity_id):
        stage = rng.choice(["Closed Won", "Closed Lost", "Proposal", "closed won"])
        quote = rng.amount(), rng.choice(["Small", "Enterprise"]), rng.randrange(101)
        terms = rng.randrange(300), rng.date(), rng.choice([-1, 0, 1, 12, 36])
        dates = rng.date(), rng.maybe(rng.date())
        foreign_keys = rng.user(), rng.maybe(rng.campaign())
        return (
            opportunity_id,
            *foreign_keys,
            *dates,
            stage,
            *map(rng.maybe, quote + terms),
        )

    return [make_opportunity(opportunity_id) for opportunity_id in range(300)]


def _generate_contacts(rng):
    def make_contact(contact_id):
        name = rng.choice(["a", "A", "é", "É"]) + str(rng.randrange(50))
        email = rng.choice(
            [f"{name}@firm.example", f" {name}@FIRM.example ", name, " ", None]
        )
        device = rng.choice([name, "", None, None, None])
        domain = rng.choice(
            ["big.example", " BIG.example", "É.example", "é.example", " ", None]
        )
        return (
            contact_id,
            rng.maybe(str(rng.randrange(90))),
            email,
            device,
            domain,
            rng.load_time(),
        )

    hot_user_contact = (-1, "hot", None, None, "big.example", rng.load_time())
    return [hot_user_contact, *map(make_contact, range(160))]


def _generate_spend_plans(rng):
    start_dates = {
        "later": "2025-07-01",
        "overlapping": "2025-05-30",
        "first": "2023-12-30",
    }
    start_dates["after a null"] = "2025-01-16"
    return [
        (
            name,
            dt.date.fromisoformat(start) + dt.timedelta(day_offset),
            campaign_id,
            rng.channel(campaign_id),
        )
        + (rng.maybe(rng.amount()), rng.count())
        for name, start in start_dates.items()
        for day_offset in (0, 1, 2, 5)
        for campaign_id in rng.sample(range(1, 8), 4)
    ]


def _generate_feed(rng):
    def make_field(valid_value, invalid_values):
        return rng.maybe(
            rng.choice(
                [
                    valid_value,
                    valid_value,
                    valid_value,
                    f"  {valid_value} ",
                    rng.choice(invalid_values),
                ]
            )
        )

    def make_line(feed_id):
        date = rng.choice([rng.date().isoformat()] * 8 + ["0001-01-01", "9999-12-31"])
        return (
            feed_id,
            rng.load_time(),
            make_field(
                f"{rng.randrange(450):0{rng.choice([1, 25])}d}", INVALID_NUMBERS
            ),
            make_field(date, INVALID_DATES),
            make_field(rng.choice(["1", "9223372036854775807"]), INVALID_NUMBERS),
            make_field(rng.user(), ["\tx\n"]),
            make_field(rng.choice(STAGES), [" "]),
            make_field(
                rng.choice([f"{rng.amount():.2f}", "-0", "999999999999.9"]),
                INVALID_AMOUNTS,
            ),
        )

    return [make_line(feed_id) for feed_id in range(400)]


def _generate_market_days(rng):
    keys = sorted({(rng.choice([1, 1, 1, 2]), rng.date()) for _ in range(400)})
    rows = [(*key, *(rng.maybe(rng.amount()) for _ in range(6))) for key in keys]
    return [*rows, (3, rng.date(), 5.0), (4, rng.date(), None, 5.0)]


def generate_edge_case_rows(seed: int) -> list[tuple[raw.RawTable, list[tuple]]]:
    """Return a (table, rows) pair for every raw table."""
    rng = EdgeCaseGenerator(seed)
    milestones = [
        (
            milestone_id,
            rng.randrange(15),
            rng.maybe(rng.date()),
            rng.maybe(rng.amount()),
        )
        for milestone_id in range(50)
    ]
    return [
        (raw.SPEND_REPORTS.with_load_time, _generate_reports(rng)),
        (raw.CONVERSIONS.with_load_time, _generate_conversions(rng)),
        (raw.CRM_EVENTS.with_load_time, _generate_crm_events(rng)),
        (raw.BUDGETS, _generate_budgets(rng)),
        (raw.TOUCHPOINTS, _generate_touchpoints(rng)),
        (raw.OPPORTUNITIES, _generate_opportunities(rng)),
        (raw.CONTACTS, _generate_contacts(rng)),
        (raw.LOGINS, rng.with_copies([(rng.user(), rng.time()) for _ in range(400)])),
        (raw.SPEND_PLANS, _generate_spend_plans(rng)),
        (raw.MILESTONES, milestones),
        (raw.CONVERSION_FEED, _generate_feed(rng)),
        (MARKET_DAYS, _generate_market_days(rng)),
    ]


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Write every raw table, split across ``FILES_PER_TABLE`` Parquet files."""
    for table, rows in generate_edge_case_rows(seed):
        for part in range(FILES_PER_TABLE):
            append_raw_file(folder, table, rows[part::FILES_PER_TABLE])
