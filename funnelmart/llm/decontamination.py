"""Detect benchmark contamination in a corpus with a prefix-filtered set join on word shingles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    unhex,
    zeroifnull,
)

from funnelmart.llm.containment import (
    BATCH_TOKENS,
    find_contained_patterns,
    split_normalized_words,
)
from funnelmart.llm.corpus import filter_by_row_key, text_or_empty
from funnelmart.session import write_scratch


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for matching a benchmark item in a document.

    Items are split into sliding windows of ``window_words`` words. A shorter item is a single
    window, as is every item if ``window_words`` is None. Each window is compared with all text
    spans of the same length. If ``containment`` is set, a span matches when it contains at least
    that fraction of the window's distinct shingles of ``shingle_words`` words. Otherwise it must
    equal the window word for word.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    containment: float | None = None
    batch_tokens: int = BATCH_TOKENS


def _build_item_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per window with its ``item_id``, ``words`` and MD5 digest as ``pattern``."""
    item_length = size("item")
    width = least(item_length, lit(rule.window_words))
    return (
        benchmark.select(
            "item_id", split_normalized_words(text_or_empty()).alias("item")
        )
        .filter(item_length > 0)
        .withColumn("start", explode(sequence(lit(1), item_length - width + 1)))
        .select("item_id", F.slice("item", col("start"), width).alias("words"))
        .withColumn("pattern", unhex(md5(array_join("words", " "))))
    )


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return document word counts and each match's ``key``, ``pattern``, ``start`` and ``end``."""
    patterns = (
        windows.select("pattern", "words")
        .distinct()
        .withColumns(
            {
                "shingle_words": least(size("words"), lit(rule.shingle_words)),
                "block_words": size("words"),
                "stride": lit(1),
                "threshold": lit(rule.containment or 1.0),
            }
        )
    )
    result = find_contained_patterns(docs, patterns, rule.batch_tokens)
    matches = result.matches
    if rule.containment is None:
        matches = matches.filter(col("block") == col("words"))
    end = col("start") + size("block")
    return result.documents, matches.select("key", "pattern", "start", end.alias("end"))


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return distinct matches as ``doc_id``, ``item_id`` and word range [``start``, ``end``)."""
    windows = _build_item_windows(benchmark, rule)
    _, matches = _find_occurrences(docs, windows, rule)
    return (
        matches.join(windows, "pattern")
        .select("key.doc_id", "item_id", "start", "end")
        .distinct()
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Report each row's ``doc_id``, ``n_words``, ``n_hit`` matched words and sorted ``item_ids``.

    Null and empty texts have no words, in both documents and items. An item with a null id still
    matches but is omitted from ``item_ids``. Duplicate items count once, while duplicate documents
    each get their own row.
    """
    windows = _build_item_windows(benchmark, rule)
    doc_lengths, matches = _find_occurrences(docs, windows, rule)
    pattern_items = write_scratch(windows.select("pattern", "item_id").distinct())
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = col("end") - greatest("start", F.max("end").over(preceding_rows))
    summary = (
        matches.join(pattern_items, "pattern")
        .withColumn("new_words", greatest(new_words, lit(0)))
        .groupBy("key")
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return doc_lengths.join(write_scratch(summary), "key", "left").select(
        "key.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that match a benchmark item, leaving the other rows unchanged."""
    _, matches = _find_occurrences(docs, _build_item_windows(benchmark, rule), rule)
    return filter_by_row_key(
        docs, write_scratch(matches.select("key").distinct()), "left_anti"
    )
