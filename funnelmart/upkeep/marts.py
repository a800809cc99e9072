"""The campaign dimension and the four fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from funnelmart.config import MarketingConfig
from funnelmart.operators import (
    campaigns,
    cohorts,
    incremental,
    mix,
    pacing,
    performance,
)
from funnelmart.operators.budgets import (
    BUDGET_COLUMN,
    CAMPAIGN_MONTH_KEY,
    validate_monthly_budgets,
)
from funnelmart.operators.joins import null_safe_join
from funnelmart.session import write_scratch
from funnelmart.sources.deliveries import Snapshot
from funnelmart.sources.warehouse import Bookmark, Warehouse, month_partition_expr
from funnelmart.upkeep.stored_table import StoredTable, checksum
from funnelmart.upkeep.summaries import (
    DailyFunnel,
    ReportCounts,
    IncrementalAggregate,
    UserMonths,
)


class CampaignsMart(IncrementalAggregate):
    """The campaign dimension table."""

    name = "dim_campaigns"
    keys = ["campaign_id"]

    def build(self, reports: DataFrame) -> DataFrame:
        return campaigns.dim_campaigns(reports, self.config)

    def combine(self, partials: DataFrame) -> DataFrame:
        attribute_columns = partials.drop(*self.keys).columns
        return partials.groupBy(*self.keys).agg(
            *(F.max(name).alias(name) for name in attribute_columns)
        )


class PerformanceMart(StoredTable):
    """The performance fact table. A refresh reads previously loaded reports from this table."""

    name = "fct_marketing_performance"
    keys = performance.CAMPAIGN_DAY_KEY
    partition_by = month_partition_expr("date")

    def build(self, reports: DataFrame, conversions: DataFrame) -> DataFrame:
        return performance.marketing_performance(reports, conversions, self.config)

    def changes(self, reports: DataFrame, conversions: DataFrame) -> DataFrame:
        report_counts = ReportCounts(
            self.warehouse, self.config, self.sources[0]
        ).refresh()
        funnel = DailyFunnel(self.warehouse, self.config, self.sources[1])
        funnel.refresh()
        scope = write_scratch(
            incremental.get_refresh_scope(report_counts, reports, conversions)
        )
        partitions = self.warehouse.partitions_of(
            self.name, scope.withColumnRenamed("month", "date")
        )
        return incremental.compute_performance_changes(
            self.read(partitions),
            funnel.read(partitions),
            scope,
            reports,
            conversions,
            self.config,
        )

    def change_marks(self) -> dict[str, Column]:
        return {"is_new_row": lit(False), "new_conversions": lit(0).cast("long")}


class BudgetSnapshot:
    """Budget ``rows`` with a checksum per month. Raises on duplicate campaign-month budgets."""

    def __init__(self, rows: DataFrame):
        by_month = validate_monthly_budgets(rows).groupBy(
            expr(month_partition_expr("budget_month"))
        )
        self.rows = rows
        self.checksums = dict(
            by_month.agg(checksum("campaign_id", BUDGET_COLUMN)).collect()
        )


class PacingMart(StoredTable):
    """The pacing fact table. A refresh applies new reports and budget changes for any month."""

    name = "fct_marketing_budget_pacing"
    keys = CAMPAIGN_MONTH_KEY
    partition_by = month_partition_expr("date")

    def __init__(
        self,
        warehouse: Warehouse,
        config: MarketingConfig,
        reports: Snapshot,
        budgets: BudgetSnapshot,
    ):
        super().__init__(warehouse, config, reports)
        self.budgets = budgets.rows
        self.versions = budgets.checksums

    def build(self, reports: DataFrame) -> DataFrame:
        return pacing.budget_pacing(reports, self.budgets, self.config)

    def changes(self, reports: DataFrame) -> DataFrame:
        partitions = (
            self.warehouse.partitions_of(self.name, reports) | self.changed_versions()
        )
        return incremental.compute_pacing_changes(
            self.read(partitions), reports, self.budgets, self.config
        )

    def change_marks(self) -> dict[str, Column]:
        return incremental.get_previous_pacing_columns()


class CohortsMart(StoredTable):
    """The cohort LTV matrix. A refresh applies new conversions and campaign channel changes."""

    name = "fct_cohort_ltv_matrix"
    keys = cohorts.MATRIX_KEY
    partition_by = month_partition_expr("acquisition_cohort_month")

    def __init__(
        self,
        warehouse: Warehouse,
        config: MarketingConfig,
        source: Snapshot,
        lookup: DataFrame,
    ):
        super().__init__(warehouse, config, source)
        self.lookup = lookup
        self.versions = {
            "channels": lookup.agg(checksum("campaign_id", "channel")).first()[0]
        }

    def build(self, conversions: DataFrame) -> DataFrame:
        return cohorts.cohort_ltv_matrix(conversions, self.lookup, self.config)

    def changes(self, conversions: DataFrame) -> DataFrame:
        previous_user_months = UserMonths(
            self.warehouse, self.config, *self.applied_sources()
        )
        new_user_months = write_scratch(previous_user_months.build(conversions))
        deltas = write_scratch(
            incremental.compute_cohort_deltas(
                previous_user_months.refresh(), new_user_months
            )
        )
        affected_cells = deltas.withColumnRenamed(
            "cohort_month", "acquisition_cohort_month"
        )
        partitions = (
            None
            if self.changed_versions()
            else self.warehouse.partitions_of(self.name, affected_cells)
        )
        return incremental.compute_cohort_changes(
            self.read(partitions), deltas, self.lookup
        )

    def change_marks(self) -> dict[str, Column]:
        return {"previous_active_users": col("active_users_in_period")}

    def is_deleted(self) -> Column:
        return col("active_users_in_period") == 0


class MixMart(StoredTable):
    """Marketing mix model features, derived only from the stored performance fact table.

    A refresh reads only the monthly performance partitions that were rewritten.
    """

    name = "fct_marketing_mmm_features"
    keys = ["date"]

    def __init__(self, warehouse: Warehouse, config: MarketingConfig):
        super().__init__(warehouse, config)
        self.versions = warehouse.partition_versions(PerformanceMart.name)

    def build(self) -> DataFrame:
        return mix.mmm_features(self.warehouse.read(PerformanceMart.name), self.config)

    def changes(self) -> DataFrame:
        """Return all rows, since there is only one per date and a new date shifts later lags."""
        changed_months = self.changed_versions()
        existing = self.read()
        recomputed = mix.pivot_by_channel(
            self.warehouse.read(PerformanceMart.name, changed_months), self.config
        )
        unchanged = existing.filter(
            ~expr(PerformanceMart.partition_by).isin(*changed_months)
        ).select(recomputed.columns)
        features = mix.with_adstock(unchanged.union(recomputed), self.config)
        previous_revenue = existing.select(
            "date", col("total_revenue").alias("previous_total_revenue")
        )
        return null_safe_join(features, previous_revenue, self.keys, "left")

    def change_marks(self) -> dict[str, Column]:
        return {"previous_total_revenue": col("total_revenue")}

    def store_changes(self, changes: DataFrame, bookmark: Bookmark) -> None:
        self.warehouse.replace(self.name, changes, bookmark)
