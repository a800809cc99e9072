"""Load the manually maintained conversion feed and upsert restated rows into current-state tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from funnelmart.functions.columns import all_not_null
from funnelmart.operators import ingest
from funnelmart.operators.joins import semi_join, materialize_for_size_estimate
from funnelmart.plans._inputs import snapshot_sources
from funnelmart.plans.incremental import INITIAL_LOAD_CUTOFF
from funnelmart.session import materialize, write_scratch
from funnelmart.sources.deliveries import Snapshot
from funnelmart.sources.raw import CONVERSION_FEED, CONVERSIONS, SPEND_REPORTS
from funnelmart.sources.warehouse import Bookmark, Warehouse, month_partition_expr

ACCEPTED_FEED_TABLE = "conversion_feed_accepted"
REJECTED_FEED_TABLE = "conversion_feed_quarantine"
CURRENT_CONVERSIONS_TABLE = "conversions_current"
CURRENT_REPORTS_TABLE = "spend_reports_current"
REPORT_VERSIONS_TABLE = "spend_report_versions"
REJECTED_REPORTS_TABLE = "spend_reports_quarantine"

# Partition by ID range, since a correction can change a conversion's date but not its ID. IDs grow
# over time, so a batch spans few ranges. Ranges map round-robin to a fixed number of partitions.
_ID_RANGE_PARTITION_EXPR = (
    "string(pmod(shiftright(coalesce(conversion_id, 0), 24), 256))"
)


def conversion_feed_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid feed rows with types, quarantine the rest, and return all with reject reasons."""
    warehouse = Warehouse(spark, output_dir)
    feed = CONVERSION_FEED.read(spark, input_dir)
    parsed = materialize(ingest.parse_feed(feed))
    metadata_cols = ["feed_id", "received_at"]
    is_valid = isnull("reject_reason")
    accepted = warehouse.replace(
        ACCEPTED_FEED_TABLE,
        parsed.filter(is_valid).select(*metadata_cols, *CONVERSIONS.columns),
    )
    rejected = warehouse.replace(
        REJECTED_FEED_TABLE,
        parsed.filter(~is_valid).select(*metadata_cols, "original.*", "reject_reason"),
    )
    read_count = feed.count()
    written_count = (
        accepted.select(*metadata_cols).union(rejected.select(*metadata_cols)).count()
    )
    if read_count != written_count:
        raise RuntimeError(f"Read {read_count} feed lines but stored {written_count}")
    return parsed.drop("received_at", "original")


def _read_unprocessed_rows(
    source: Snapshot, warehouse: Warehouse, table: str
) -> DataFrame:
    """Read rows added since the table's bookmark, or all rows if it is missing or unusable.

    Falling back to a full read is safe because upserts are idempotent.
    """
    source_bookmark = warehouse.bookmark(table).get(source.table.name)
    if source_bookmark and source.extends(
        previous_snapshot := source.recall(source_bookmark)
    ):
        return source.rows_since(previous_snapshot)
    return source.rows()


def _build_bookmark(*sources: Snapshot) -> Bookmark:
    return {source.table.name: source.mark for source in sources}


def conversion_feed_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge resent rows and feed corrections, keeping one current row per conversion."""
    warehouse = Warehouse(spark, output_dir)
    table = CURRENT_CONVERSIONS_TABLE
    source, feed = snapshot_sources(
        spark, input_dir, CONVERSIONS.with_load_time, CONVERSION_FEED
    )
    if not warehouse.exists(table):
        current = ingest.get_current_versions(
            ingest.build_source_versions(source.rows())
        )
        warehouse.replace(
            table, current, _build_bookmark(source), _ID_RANGE_PARTITION_EXPR
        )
    if warehouse.bookmark(table) != (bookmark := _build_bookmark(source, feed)):
        source_versions = ingest.build_source_versions(
            _read_unprocessed_rows(source, warehouse, table)
        )
        feed_versions = ingest.build_feed_versions(
            ingest.parse_feed(_read_unprocessed_rows(feed, warehouse, table))
        )
        incoming = write_scratch(source_versions.unionByName(feed_versions))
        key_cols = ["conversion_id"]
        existing = warehouse.read(table, warehouse.partitions_of(table, incoming))
        upserts = ingest.get_current_versions(
            semi_join(existing, incoming, key_cols).unionByName(incoming)
        )
        warehouse.merge(table, upserts, key_cols, bookmark=bookmark)
    return ingest.with_merge_outcome(warehouse.read(table))


def upsert_reports(
    warehouse: Warehouse, batch: DataFrame, bookmark: Bookmark | None = None
) -> None:
    """Upsert a batch of spend reports into the current-state table, keyed by campaign-day.

    Every load of a campaign-day is kept in a version history table, from which the current row is
    derived. Batches can therefore arrive out of order, overlap or be replayed. Only the month
    partitions affected by the batch are read and rewritten.
    """
    key_cols = ingest.REPORT_KEY
    has_key = all_not_null(*ingest.REPORT_KEY)

    def write_table(table: str, df: DataFrame) -> None:
        if warehouse.exists(table):
            warehouse.rewrite_partitions(table, df, key_cols, bookmark=bookmark)
        else:
            warehouse.replace(table, df, bookmark, month_partition_expr("date"))

    warehouse.merge(
        REJECTED_REPORTS_TABLE, batch.filter(~has_key).distinct(), batch.columns
    )
    valid_reports = batch.filter(has_key)
    if warehouse.exists(REPORT_VERSIONS_TABLE):
        affected_keys = materialize_for_size_estimate(valid_reports.select(*key_cols))
        partitions = warehouse.partitions_of(REPORT_VERSIONS_TABLE, affected_keys)
        existing_versions = semi_join(
            warehouse.read(REPORT_VERSIONS_TABLE, partitions), affected_keys, key_cols
        )
        valid_reports = valid_reports.unionByName(existing_versions)
    versions = write_scratch(ingest.build_report_versions(valid_reports))
    write_table(REPORT_VERSIONS_TABLE, versions)
    write_table(CURRENT_REPORTS_TABLE, ingest.get_current_reports(versions))


def spend_restatement_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_cutoff: dt.datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Upsert new spend report files into the current-state table, keyed by campaign-day.

    If the table is missing, first build it from the reports loaded before the cutoff.
    """
    warehouse = Warehouse(spark, output_dir)
    table = CURRENT_REPORTS_TABLE
    [reports] = snapshot_sources(spark, input_dir, SPEND_REPORTS.with_load_time)
    if not warehouse.exists(table):
        initial_snapshot = reports.before(first_cutoff)
        upsert_reports(
            warehouse, initial_snapshot.rows(), _build_bookmark(initial_snapshot)
        )
    if warehouse.bookmark(table) != _build_bookmark(reports):
        upsert_reports(
            warehouse,
            _read_unprocessed_rows(reports, warehouse, table),
            _build_bookmark(reports),
        )
    return warehouse.read(table)
