"""Raw table schemas, and the batch and streaming readers that enforce them.

Each table is a Parquet file or directory at ``<input_dir>/<name>.parquet``.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from funnelmart.sources.files import Folder

# Source types that are accepted for each declared type.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "decimal", "double"),
    "timestamp_ntz": ("timestamp", "timestamp_ntz"),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise a ``SchemaError`` listing any required columns that are missing from ``df``."""
    present = set(df.columns)
    if missing := [column for column in columns if column not in present]:
        raise SchemaError(f"{table} lacks the required columns {', '.join(missing)}")


@dataclass(frozen=True)
class RawTable:
    """A named input table with its required columns and their data types."""

    name: str
    columns: Mapping[str, str]

    @property
    def with_load_time(self) -> "RawTable":
        """The same table with the ``loaded_at`` ingestion timestamp, which only some jobs need."""
        return RawTable(self.name, {**self.columns, "loaded_at": "timestamp_ntz"})

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def path(self, input_dir: str) -> str:
        """Return the table's path under ``input_dir``."""
        return f"{str(input_dir).rstrip('/')}/{self.name}.parquet"

    def scan(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the table without schema validation."""
        return spark.read.parquet(self.path(input_dir))

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the declared columns, validating their presence and types."""
        return self.conform(self.scan(spark, input_dir))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, casting compatible types and rejecting incompatible ones."""
        require_columns(df, self.columns, self.name)
        actual_types = {column: dtype.split("(")[0] for column, dtype in df.dtypes}
        mismatches = [
            f"{column} is {actual_types[column]}, not {dtype}"
            for column, dtype in self.columns.items()
            if actual_types[column]
            not in ("void", *_COMPATIBLE_TYPES.get(dtype, [dtype]))
        ]
        if mismatches:
            raise SchemaError(
                f"{self.name} has columns of the wrong type: {'; '.join(mismatches)}"
            )
        casts = (
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in self.columns.items()
        )
        return df.selectExpr(*casts)

    def stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream with the declared schema.

        Existing files are validated first, since a missing column would be read as null. Types
        that the Parquet reader cannot widen, such as decimals, are read as stored and then cast.
        """
        source_types = {}
        try:
            self.conform(existing_df := self.scan(spark, input_dir))
            source_types = {
                column: dtype for column, dtype in existing_df.dtypes if dtype != "void"
            }
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        read_types = {
            column: dtype if dtype == "bigint" else source_types.get(column, dtype)
            for column, dtype in self.columns.items()
        }
        reader = spark.readStream.schema(RawTable(self.name, read_types).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A streaming source path must be a directory or a glob, so pass a single file as a glob.
        parent, _, basename = self.path(input_dir).rpartition("/")
        is_file = Folder(spark, parent).has_file(basename)
        path = f"{parent}/{{{basename}}}" if is_file else self.path(input_dir)
        return self.conform(reader.parquet(path))


SPEND_REPORTS = RawTable(
    "marketing_perf_raw",
    {
        "date": "date",
        "campaign_id": "bigint",
        "channel": "string",
        "source_medium": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "spend": "double",
        "sessions": "bigint",
    },
)

CONVERSIONS = RawTable(
    "conversion_raw",
    {
        "conversion_id": "bigint",
        "conversion_date": "date",
        "campaign_id": "bigint",
        "user_id": "string",
        "conversion_type": "string",
        "revenue": "double",
    },
)

CRM_EVENTS = RawTable(
    "crm_events_raw",
    {
        "user_id": "string",
        "status_change_date": "date",
        "customer_status": "string",
        "monthly_recurring_revenue": "bigint",
    },
)

BUDGETS = RawTable(
    "campaign_budgets_dim",
    {
        "budget_month": "date",
        "campaign_id": "bigint",
        "channel": "string",
        "monthly_allocated_budget": "double",
    },
)

TOUCHPOINTS = RawTable(
    "event_touchpoints_raw",
    {
        "touchpoint_id": "bigint",
        "user_id": "string",
        "touched_at": "timestamp_ntz",
        "campaign_id": "bigint",
        "touch_type": "string",
        "landing_url": "string",
    },
)

OPPORTUNITIES = RawTable(
    "crm_opportunities_raw",
    {
        "opportunity_id": "bigint",
        "user_id": "string",
        "campaign_id": "bigint",
        "created_date": "date",
        "close_date": "date",
        "stage": "string",
        "deal_size": "double",
        "deal_size_tier": "string",
        "icp_score": "bigint",
        "conversion_id": "bigint",
        "contract_start_date": "date",
        "contract_months": "bigint",
    },
)

CONTACTS = RawTable(
    "crm_contacts_raw",
    {
        "contact_id": "bigint",
        "user_id": "string",
        "email": "string",
        "device_id": "string",
        "company_domain": "string",
        "updated_at": "timestamp_ntz",
    },
)

LOGINS = RawTable(
    "product_logins_raw", {"user_id": "string", "login_at": "timestamp_ntz"}
)

SPEND_PLANS = RawTable(
    "spend_plans_raw",
    {
        "scenario": "string",
        "plan_date": "date",
        "campaign_id": "bigint",
        "channel": "string",
        "planned_spend": "double",
        "planned_impressions": "bigint",
    },
)

MILESTONES = RawTable(
    "event_milestones_raw",
    {
        "milestone_id": "bigint",
        "campaign_id": "bigint",
        "due_date": "date",
        "planned_amount": "double",
    },
)

CONVERSION_FEED = RawTable(
    "conversion_feed_raw",
    {
        "feed_id": "bigint",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(CONVERSIONS.columns, "string"),
    },
)


def build_market_days_table(channels: Iterable[str]) -> RawTable:
    """Define the table of daily revenue per reseller market, with one spend column per channel."""
    spend_columns = {f"spend_{channel}": "double" for channel in channels}
    columns = {
        "market_id": "bigint",
        "date": "date",
        "total_revenue": "double",
        **spend_columns,
    }
    return RawTable("market_mix_raw", columns)
