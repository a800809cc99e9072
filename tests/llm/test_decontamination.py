"""Test benchmark overlap from the filtered set join against a brute-force sliding-window search."""

import random

import pytest

from funnelmart.llm import queries
from funnelmart.llm.decontamination import (
    OverlapRule,
    find_contaminated_spans,
    build_contamination_report,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, tokenize_words, generate_text
from tests.support import assert_tables_equal, to_multiset, make_df, run_sql

QUESTION = generate_text(90, 25)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION[40:]),
    (1, "Zebra"),
    (2, "two Words"),
    (3, "x y x y x y x y x y x"),
    (4, None),
    (5, " ?! "),
    (None, "an item without an id"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, generate_text(5, 60_000) + " " + QUESTION.upper()),
    *[(21, f"{QUESTION} and again\n{QUESTION}")] * 2,
    (21, " ".join(QUESTION.split()[:9])),
    (22, "y x y x y x y x y y x y x y x y x y x y x y"),
    (23, "zebra"),
    (24, "zebras two, words! An item without an id"),
    (None, "two words two"),
]


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string, words string", items)


def brute_force_overlap(text, items, rule):
    def shingles(words, size):
        return {tuple(words[n : n + size]) for n in range(len(words) - size + 1)}

    def is_match(span, window):
        if rule.containment is None:
            return span == window
        window_shingles = shingles(window, size := min(rule.shingle_words, len(window)))
        return (
            len(window_shingles & shingles(span, size)) / len(window_shingles)
            >= rule.containment
        )

    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(text)) for item_id, text in items
    ):
        width = min(rule.window_words or len(item_words), len(item_words))
        for window in (
            item_words[n : n + width]
            for n in range(len(item_words) - width + 1)
            if width
        ):
            for start in range(len(words)):
                if is_match(span := words[start : start + width], window):
                    matched_positions.update(range(start, start + len(span)))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), tuple(sorted(matched_item_ids - {None}))


def assert_matches_brute_force(spark, rows, items, rule):
    report = build_contamination_report(
        documents(spark, rows), benchmark(spark, items), rule
    ).collect()
    assert to_multiset(
        (*row[:3], tuple(row.item_ids)) for row in report
    ) == to_multiset(
        (doc_id, *brute_force_overlap(text, items, rule)) for doc_id, text in rows
    )
    return report


def test_finds_exact_window_matches_in_edge_case_rows(spark, as_if_large):
    report = assert_matches_brute_force(spark, ROWS, BENCHMARK_ITEMS, OverlapRule())
    assert sum(row.n_hit > 0 for row in report) == 7


def test_finds_partial_containment_of_whole_items_across_batches(spark):
    rng = random.Random(6)
    items = [
        (n, " ".join(rng.choices("abcdef", k=rng.randint(6, 14)))) for n in range(10)
    ]
    rows = [(n, " ".join(rng.choices("abcdefg", k=n))) for n in range(60)]
    rule = OverlapRule(
        window_words=None, shingle_words=2, containment=0.6, batch_tokens=70
    )
    report = assert_matches_brute_force(spark, rows, items, rule)
    assert 10 < sum(row.n_hit > 0 for row in report) < 55


@pytest.mark.parametrize("rows, items", [([], BENCHMARK_ITEMS), (ROWS[-3:], [])])
def test_handles_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items, OverlapRule())


def test_spans_include_item_id_and_word_offsets(spark):
    spans = find_contaminated_spans(
        documents(spark, ROWS[-3:]), benchmark(spark, BENCHMARK_ITEMS[3:5])
    )
    assert to_multiset(spans) == to_multiset(
        [(23, 1, 0, 1), (24, 2, 1, 3), (None, 2, 0, 2)]
    )


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_sql(queries.BENCHMARK_OVERLAP_SQL, small_tables)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_overlap(spark, small_tables), expected)
