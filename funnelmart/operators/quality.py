"""Data quality tests for the raw tables, and id gap detection to find missing conversions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    explode,
    inline,
    instr,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    pmod,
    reverse,
    rtrim,
    sequence,
    shiftright,
    struct,
    substring,
    try_add,
    when,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null, bit_mask, total
from funnelmart.functions.labels import has_status, is_win
from funnelmart.session import materialize
from funnelmart.sources.raw import BUDGETS, CONVERSIONS, CRM_EVENTS, SPEND_REPORTS

# Maps (test type, column name) to a predicate that is true for failing rows.
RowTests = Mapping[tuple[str, str], Column]

# Ids are packed into bitmap words of 2**6 bits. Words are grouped into a hierarchy of blocks by the
# ids' high-order bits, so that no block has more than 2**16 children.
_WORD_BITS = 6
_BLOCK_BITS = (18, 34, 50)


def not_null(*columns: str) -> RowTests:
    """Build a not-null test for each column."""
    return {("not_null", column): isnull(column) for column in columns}


def accepted_values(column: str, values: Sequence[str]) -> RowTests:
    """Build a test that a column is null or one of ``values``."""
    return {("accepted_values", column): ~col(column).isin(*values)}


def require_not_null_iff(column: str, condition: Column) -> RowTests:
    """Build a test that a column is non-null if and only if ``condition`` holds."""
    return {("consistent", column): isnotnull(column) != condition}


def _build_test_results(
    df: DataFrame, table: str, failure_counts: RowTests, row_count: Column
) -> DataFrame:
    """Build one result row per test from the failure count and row count aggregates."""
    result_structs = (
        struct(
            lit(test).alias("test"),
            lit(column).alias("column_name"),
            failure_count.alias("failing_rows"),
        )
        for (test, column), failure_count in failure_counts.items()
    )
    return (
        df.agg(array(*result_structs).alias("outcomes"), row_count.alias("total_rows"))
        .select(lit(table).alias("table_name"), inline("outcomes"), "total_rows")
        .withColumn("passed", col("failing_rows") == 0)
    )


def check_rows(df: DataFrame, table: str, tests: RowTests) -> DataFrame:
    """Run any number of row-level tests in a single scan."""
    failure_counts = {test: count_if(predicate) for test, predicate in tests.items()}
    return _build_test_results(df, table, failure_counts, count("*"))


def check_unique(
    df: DataFrame, table: str, key: Sequence[str], tests: RowTests
) -> DataFrame:
    """Check that ``key`` is unique, and run row-level tests in the same scan.

    Each row after the first for a key counts as a failure. Keys containing a null are exempt from
    the uniqueness check.
    """
    aliases = {test: "_".join(test) for test in tests}
    key_counts = df.groupBy(*key).agg(
        count("*").alias("count"),
        *(count_if(tests[test]).alias(aliases[test]) for test in tests)
    )
    failure_counts = {test: total(alias) for test, alias in aliases.items()}
    failure_counts["unique", ",".join(key)] = total(
        when(all_not_null(*key), col("count") - 1)
    )
    return _build_test_results(key_counts, table, failure_counts, total("count"))


def check_relationship(
    df: DataFrame, table: str, column: str, parent: DataFrame
) -> DataFrame:
    """Check referential integrity: every non-null ``column`` value must exist in ``parent``."""
    parent_keys = parent.select(column).distinct().withColumn("is_known", lit(True))
    orphan_count = total(when(isnotnull(column) & isnull("is_known"), col("count")))
    key_counts = df.groupBy(column).count().join(parent_keys, column, "left")
    return _build_test_results(
        key_counts, table, {("relationship", column): orphan_count}, total("count")
    )


def check_sources(
    reports: DataFrame,
    conversions: DataFrame,
    crm_events: DataFrame,
    budgets: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the standard tests on the four core sources. Failures are reported, never raised."""
    channels = [channel.label for channel in config.mix_channels]
    is_paying = ~has_status(config.statuses.churned) & ~has_status(config.statuses.free)
    report_tests = not_null("date", "campaign_id") | accepted_values(
        "channel", channels
    )
    conversion_tests = (
        not_null("conversion_id", "conversion_date")
        | accepted_values("conversion_type", config.funnel)
        | require_not_null_iff("revenue", is_win(config))
    )
    crm_tests = (
        not_null("user_id", "status_change_date")
        | accepted_values("customer_status", config.statuses)
        | require_not_null_iff("monthly_recurring_revenue", is_paying)
    )
    results = [
        check_unique(
            reports, SPEND_REPORTS.name, ["date", "campaign_id"], report_tests
        ),
        check_unique(
            conversions, CONVERSIONS.name, ["conversion_id"], conversion_tests
        ),
        check_relationship(conversions, CONVERSIONS.name, "campaign_id", reports),
        check_rows(crm_events, CRM_EVENTS.name, crm_tests),
        check_relationship(budgets, BUDGETS.name, "campaign_id", reports),
    ]
    return reduce(DataFrame.unionByName, results)


def _bit_position_to_id(position: Column) -> Column:
    """Convert a 1-based position in a word's ``bits`` string to the id it represents."""
    return col("base") + (position - 1)


def _find_gaps_within_words(words: DataFrame) -> DataFrame:
    """Return the ids ``before`` and ``after`` each interior zero run in ``bits``, as in "1001"."""
    position = col("position")
    bits_through_previous_id = rtrim(left("bits", position - 1), lit("0"))
    return (
        words.filter(col("bits").contains("10"))
        .withColumn(
            "position", explode(sequence(instr("bits", "10") + 2, length("bits")))
        )
        .filter(substring("bits", position - 1, 2) == "01")
        .select(
            _bit_position_to_id(length(bits_through_previous_id)),
            _bit_position_to_id(position),
        )
        .toDF("before", "after")
    )


def find_id_gaps(df: DataFrame, column: str) -> DataFrame:
    """Find the ranges of integers missing between a column's minimum and maximum values.

    Ids are shuffled as bitmap words, which avoids both enumerating the full range and a global
    sort. Gaps are found within words, then between the words of a block, then at each higher level.
    """
    bit_offset = pmod(column, lit(1 << _WORD_BITS))
    words = materialize(
        df.filter(isnotnull(column))
        .groupBy((col(column) - bit_offset).alias("base"))
        .agg(reverse(F.bin(bit_or(bit_mask(bit_offset)))).alias("bits"))
    )
    candidate_gaps = [_find_gaps_within_words(words)]
    ranges = words.select(
        _bit_position_to_id(instr("bits", "1")), _bit_position_to_id(length("bits"))
    ).toDF("low", "high")
    for block_id in (*(shiftright("low", bits) for bits in _BLOCK_BITS), lit(0)):
        ranges = ranges.withColumn("block", block_id)
        before = lag("high").over(Window.partitionBy("block").orderBy("low"))
        candidate_gaps.append(
            ranges.select(before.alias("before"), col("low").alias("after"))
        )
        ranges = ranges.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    before, after = col("before"), col("after")
    return (
        reduce(DataFrame.unionByName, candidate_gaps)
        .filter(try_add(before, lit(1)) < after)
        .select(
            (before + 1).alias("gap_start"),
            (after - 1).alias("gap_end"),
            (after - 1 - before).alias("missing_ids"),
        )
    )
