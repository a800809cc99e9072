"""Business configuration: channel labels, funnel stages, pacing bands and decay rates.

Labels are matched exactly, so case and whitespace matter. Pass a custom ``MarketingConfig`` to
a job or operator to use another channel set or funnel.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple


class Funnel(NamedTuple):
    """The conversion types that make up the funnel, in order."""

    mql: str = "MQL"
    demo: str = "Demo Request"
    trial: str = "Trial Sign-up"
    won: str = "Closed Won"


class CustomerStatuses(NamedTuple):
    """Customer status values from the CRM. The last two are legacy values."""

    active: str = "Active"
    at_risk: str = "At Risk"
    expanded: str = "Expanded"
    churned: str = "Churned"
    free: str = "Active Free Tier"
    upgraded: str = "Upgraded to Premium"


class ClosedStages(NamedTuple):
    """Terminal stages of a sales opportunity. All other stages are open."""

    won: str = "Closed Won"
    lost: str = "Closed Lost"


class PacingBand(NamedTuple):
    """Inclusive bounds for on-pace spend, as multiples of the target."""

    lower: float
    upper: float


class MixChannel(NamedTuple):
    """A channel with its own columns in the marketing-mix table.

    ``decay`` is the fraction of a day's spend that carries over to the next day. If ``by_prefix``
    is set, every label that starts with ``label`` maps to the channel.
    """

    suffix: str
    label: str
    decay: float | None = None
    by_prefix: bool = False


@dataclass(frozen=True)
class MarketingConfig:
    """Business rules and model settings shared by the jobs."""

    zero_cost_channels: tuple[str, ...] = ("Organic Search", "Email")
    bursty_channels: tuple[str, ...] = ("Events",)
    paid_band: PacingBand = PacingBand(0.85, 1.15)
    bursty_band: PacingBand = PacingBand(0.60, 1.40)
    mix_channels: tuple[MixChannel, ...] = (
        MixChannel("linkedin", "LinkedIn Ads", decay=0.70),
        MixChannel("google", "Google Ads", decay=0.60),
        MixChannel("organic", "Organic Search"),
        MixChannel("email", "Email", by_prefix=True),
        MixChannel("events", "Events"),
    )
    adstock_lags: int = 2
    funnel: Funnel = Funnel()
    statuses: CustomerStatuses = CustomerStatuses()
    closed_stages: ClosedStages = ClosedStages()
    # Input features for each model: marketing-mix table columns and calendar features.
    revenue_features: tuple[str, ...] = (
        "adstock_spend_google",
        "adstock_spend_linkedin",
        "spend_organic",
        "spend_email",
        "impressions_google",
        "impressions_linkedin",
        "day_of_week",
        "month",
    )
    cac_features: tuple[str, ...] = (
        "adstock_spend_linkedin",
        "adstock_spend_google",
        "spend_email",
        "spend_events",
        "day_of_week",
        "month_of_year",
        "quarter",
    )
    cac_outlier_limit: float = 50_000
    eval_fraction: float = 0.2

    @classmethod
    def from_json(cls, text: str) -> "MarketingConfig":
        """Build a config from the defaults and JSON overrides, e.g. ``{"funnel": {"won": "Sold"}}``."""
        defaults = cls()

        def parse_field(name: str, value: object) -> object:
            if name == "mix_channels":
                return tuple(MixChannel(**channel) for channel in value)
            if isinstance(value, dict):
                return getattr(defaults, name)._replace(**value)
            return tuple(value) if isinstance(value, list) else value

        return cls(
            **{
                name: parse_field(name, value)
                for name, value in json.loads(text).items()
            }
        )

    @property
    def adstocked_channels(self) -> tuple[MixChannel, ...]:
        """The mix channels that have an adstock decay rate."""
        return tuple(
            channel for channel in self.mix_channels if channel.decay is not None
        )


DEFAULT_CONFIG = MarketingConfig()
