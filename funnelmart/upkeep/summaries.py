"""Incremental aggregates of the raw tables, so a refresh does not have to rescan old raw files.

Each aggregate is built lazily, the first time a refresh needs it.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.money import money_sum
from funnelmart.operators import cohorts, incremental, performance
from funnelmart.operators.joins import semi_join
from funnelmart.session import write_scratch
from funnelmart.sources.warehouse import month_partition_expr
from funnelmart.upkeep.stored_table import StoredTable


class IncrementalAggregate(StoredTable):
    """An aggregate of one raw table, updated by merging in each new batch's partial aggregate."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def changes(self, new_rows: DataFrame) -> DataFrame:
        delta = write_scratch(self.build(new_rows))
        existing = self.read(
            self.partition_by and self.warehouse.partitions_of(self.name, delta)
        )
        return self.combine(semi_join(existing, delta, self.keys).unionByName(delta))


class ReportCounts(IncrementalAggregate):
    """Spend report counts per campaign and month."""

    name = "summary_report_counts"
    keys = incremental.REPORT_MONTH

    def build(self, reports: DataFrame) -> DataFrame:
        return incremental.count_monthly_reports(reports)

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.keys).agg(F.sum("reports").alias("reports"))


class DailyFunnel(IncrementalAggregate):
    """Conversion totals per campaign and day, including days with no spend report yet."""

    name = "summary_daily_funnel"
    keys = ["conversion_date", "campaign_id"]
    partition_by = month_partition_expr("conversion_date")

    def build(self, conversions: DataFrame) -> DataFrame:
        return performance.aggregate_daily_funnel(conversions, self.config)

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.keys).agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_conversions", *performance.STAGE_COUNT_COLUMNS)
            ),
            money_sum("attributed_revenue").alias("attributed_revenue"),
        )


class UserMonths(IncrementalAggregate):
    """Conversion activity per user and month."""

    name = "summary_user_months"
    keys = ["user_id", "month"]

    def build(self, conversions: DataFrame) -> DataFrame:
        return cohorts.aggregate_user_months(conversions, self.config)

    def combine(self, partials: DataFrame) -> DataFrame:
        return cohorts.merge_user_months(partials)
