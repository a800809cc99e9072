"""Parse the manually maintained conversion feed and select the current version of restated rows.

Versions are ranked only by their own values, so merging is order-independent and idempotent.
This makes the load jobs safe to rerun.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from funnelmart.functions.columns import blank_to_null, case_when
from funnelmart.operators.groups import last_per_group
from funnelmart.sources.raw import CONVERSIONS, SPEND_REPORTS

# Validation patterns for the feed's typed fields. All other fields accept any text.
_DIGITS_PATTERN = "[0-9]+"
_FEED_FIELD_PATTERNS = {
    "conversion_id": _DIGITS_PATTERN,
    "conversion_date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "campaign_id": _DIGITS_PATTERN,
    "revenue": r"-?[0-9]{1,12}(\.[0-9]{1,2})?",
}
_FEED_KEYS = ("conversion_id", "conversion_date")

_CONVERSION_FIELDS = [
    column for column in CONVERSIONS.columns if column != "conversion_id"
]

# Version precedence (highest wins, nulls lowest): latest timestamp, with ties going to feed rows.
_VERSION_ORDER = ["version_at", "feed_id", *_CONVERSION_FIELDS]

REPORT_KEY = ["date", "campaign_id"]
LOAD_KEY = [*REPORT_KEY, "loaded_at"]
_REPORT_FIELDS = [
    column for column in SPEND_REPORTS.columns if column not in REPORT_KEY
]


def _parse_field(field: str) -> Column:
    text = blank_to_null(field)
    if field not in _FEED_FIELD_PATTERNS:
        return text
    matches_pattern = text.rlike(rf"\A{_FEED_FIELD_PATTERNS[field]}\z")
    return when(matches_pattern, text.try_cast(CONVERSIONS.columns[field]))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse feed rows into typed fields, adding the ``original`` text and a ``reject_reason``.

    The reason names the first field that is invalid or is a missing key, and is null for accepted
    rows. Malformed input never fails the job.
    """

    def is_invalid(field: str) -> Column:
        is_present = blank_to_null(col("original")[field]).isNotNull()
        return isnull(field) if field in _FEED_KEYS else isnull(field) & is_present

    parsed = feed.select(
        "feed_id",
        "received_at",
        *(_parse_field(field).alias(field) for field in CONVERSIONS.columns),
        struct(*CONVERSIONS.columns).alias("original"),
    )
    reject_reason = case_when(
        (is_invalid(field), field) for field in _FEED_FIELD_PATTERNS
    )
    return parsed.withColumn("reject_reason", reject_reason)


def build_source_versions(conversions: DataFrame) -> DataFrame:
    """Build version records from raw conversions, timestamped by ``loaded_at``."""
    return conversions.select(
        *CONVERSIONS.columns,
        col("loaded_at").alias("version_at"),
        lit(None).cast("long").alias("feed_id"),
        lit(True).alias("in_source"),
    )


def build_feed_versions(parsed: DataFrame) -> DataFrame:
    """Build version records from accepted ``parse_feed`` rows, timestamped by ``received_at``."""
    return parsed.filter(isnull("reject_reason")).select(
        *CONVERSIONS.columns,
        col("received_at").alias("version_at"),
        "feed_id",
        lit(False).alias("in_source"),
    )


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each conversion id, flagging ids that exist in the source."""
    return (
        versions.filter(isnotnull("conversion_id"))
        .groupBy("conversion_id")
        .agg(
            F.max(struct(*_VERSION_ORDER)).alias("winner"),
            bool_or("in_source").alias("in_source"),
        )
        .select("conversion_id", "winner.*", "in_source")
        .select(*versions.columns)
    )


def with_merge_outcome(current_versions: DataFrame) -> DataFrame:
    """Label each current conversion with the feed's upsert outcome: inserted, updated or kept."""
    outcome = (
        when(~col("in_source"), "inserted")
        .when(isnotnull("feed_id"), "updated")
        .otherwise("kept")
    )
    return current_versions.select(
        *CONVERSIONS.columns, "version_at", outcome.alias("outcome")
    )


def build_report_versions(reports: DataFrame) -> DataFrame:
    """Deduplicate to one report per campaign-day and load, keeping the one that sorts last."""
    return last_per_group(reports, LOAD_KEY, _REPORT_FIELDS)


def get_current_reports(versions: DataFrame) -> DataFrame:
    """Return each campaign-day's latest ``build_report_versions`` row and its version count."""
    latest = F.max(struct("loaded_at", *_REPORT_FIELDS))
    return versions.groupBy(*REPORT_KEY).agg(
        *(latest[field].alias(field) for field in (*_REPORT_FIELDS, "loaded_at")),
        count("*").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
