"""Test the license scan against a brute-force comparison of every template with every block."""

import math
import random

from funnelmart.llm import queries
from funnelmart.llm.licenses import LicenseRules, find_license_blocks, scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    tokenize_words,
    generate_text,
    read_stored_rows,
)
from tests.support import to_multiset

# These notices are synthetic test data and do not license anything.
NOTICES = [
    *[(20, "Released UNDER the MIT-License. cc by nc, CC BY-NC")] * 2,
    (20, "license mit the under, by nc cc"),
    (21, generate_text(3, 30_000) + " Licensed under the Apache License, Version 2.0"),
    (22, "This text is licensed under our GNU General Public License."),
    (
        23,
        "Use and redistribution in source or binary forms are permitted, with or without changes,"
        " provided that the following conditions are met",
    ),
    (None, "all rights reserved"),
]


def find_matching_blocks(text, rules):
    words = tokenize_words(text)
    for label, phrase in (
        (label, tokenize_words(text)) for label, text in rules.phrases
    ):
        for start in range(len(words)):
            if words[start : start + len(phrase)] == phrase:
                yield label, True, start, 1.0
    for label, template in (
        (label, tokenize_words(text)) for label, text in rules.templates
    ):
        stride = math.ceil(len(template) / 2)
        template_words = set(template)
        for start in range(0, len(words), stride):
            overlap = template_words.intersection(
                words[start : start + len(template) + stride - 1]
            )
            if len(overlap) / len(template_words) >= rules.threshold:
                yield label, False, start, len(overlap) / len(template_words)


def summarize_matches(text):
    blocks = list(find_matching_blocks(text, LicenseRules()))
    phrase_starts = [start for _, is_phrase, start, _ in blocks if is_phrase]
    return (
        len(tokenize_words(text)),
        len(phrase_starts),
        min(phrase_starts, default=None),
        max(phrase_starts, default=None),
        ",".join(sorted({label for label, is_phrase, _, _ in blocks if is_phrase})),
        ",".join(sorted({label for label, _, _, _ in blocks})),
        max((score for _, _, _, score in blocks), default=0),
    )


def test_detects_notices_among_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + NOTICES
    actual = scan_licenses(documents(spark, rows)).collect()
    assert to_multiset(
        (*row[:5], *map(",".join, row[5:7]), row.score) for row in actual
    ) == to_multiset((doc_id, *summarize_matches(text)) for doc_id, text in rows)
    fuzzy_matches = {row.doc_id: row.labels for row in actual if 0 < row.score < 1}
    assert fuzzy_matches == {22: ["gpl"], 23: ["bsd"]}


def test_candidate_filters_keep_all_matching_blocks(spark, as_if_large):
    rng = random.Random(7)

    def generate_letters(count):
        return " ".join(rng.choices("abcdefghijklmnopqrst", range(1, 21), k=count))

    templates = [
        (f"t{size}", generate_letters(size)) for size in (1, 2, 5, 9, 10, 16, 25)
    ]
    rules = LicenseRules([("pair", "t s"), ("twice", "t t")], templates, threshold=0.7)
    rows = [(n, generate_letters(n)) for n in range(70)]
    actual = find_license_blocks(documents(spark, rows), rules).drop("block")
    expected = [
        (n, *block) for n, text in rows for block in find_matching_blocks(text, rules)
    ]
    assert len(expected) > 200 and to_multiset(actual) == to_multiset(expected)


def test_empty_table_returns_no_notices(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_scans_every_document(spark, small_tables):
    rows = read_stored_rows(small_tables, "documents", "doc_id", "text")
    expected = [(doc_id, *summarize_matches(text)) for doc_id, text in rows]
    assert to_multiset(queries.license_scan(spark, small_tables)) == to_multiset(
        expected
    )
