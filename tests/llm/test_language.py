"""Test compression-based language identification, including low-confidence rejection."""

import numpy as np
import pytest

from funnelmart.llm import queries
from funnelmart.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_stored_rows
from tests.support import to_multiset, make_df

OTHER_LANGUAGE_SYLLABLES = "öz gü ştr ch wy éq ux bä"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [("ka", generate_text(n, 300)) for n in range(20)]
    rows += [("öz", generate_text(n, 300, OTHER_LANGUAGE_SYLLABLES)) for n in range(9)]
    return make_df(
        spark, "lang string, text string", [*rows, (None, "unlabelled"), ("ka", None)]
    )


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    true_labels = dict(read_stored_rows(medium_tables, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, medium_tables).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.03


def test_scores_full_text_and_rejects_low_margin_predictions(spark, labelled):
    mixed_text = (
        generate_text(50, 1500)
        + " "
        + generate_text(51, 6000, OTHER_LANGUAGE_SYLLABLES)
    )
    rows = [
        (1, mixed_text),
        (2, generate_text(52, 30, OTHER_LANGUAGE_SYLLABLES).upper()),
        (3, "ＱＱ жж"),
    ]
    result = identify_languages(documents(spark, rows), fit_language_model(labelled))
    assert to_multiset(
        result.select("doc_id", "language", "best_language")
    ) == to_multiset([(1, "öz", "öz"), (2, "öz", "öz"), (3, "und", "ka")])


def test_texts_without_letters_are_undetermined(spark, labelled):
    rows = identify_languages(
        documents(spark, EDGE_CASE_ROWS), fit_language_model(labelled)
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        EDGE_CASE_ROWS
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.best_language != "und") == has_letter == (row.score > 0)


def test_dictionaries_respect_size_limit(labelled):
    model = fit_language_model(labelled, model_bytes=4096)
    assert list(model.dictionaries) == ["ka", "öz"]
    assert all(1000 < len(content) <= 2048 for content in model.dictionaries.values())
    assert fit_language_model(labelled.repartition(5), model_bytes=4096) == model


def test_duplicate_training_texts_do_not_change_model(spark, labelled):
    duplicates = make_df(
        spark, "lang string, text string", [("ka", generate_text(0, 300))] * 3000
    )
    model_with_duplicates = fit_language_model(
        labelled.union(duplicates), model_bytes=4096
    )
    assert model_with_duplicates == fit_language_model(labelled, model_bytes=4096)


def test_handles_empty_tables_and_single_language_model(spark, labelled):
    empty_model = fit_language_model(labelled.limit(0))
    docs = documents(spark, [(1, "word"), (2, "")])
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert to_multiset(
        identify_languages(docs, empty_model).select("language", "score")
    ) == {("und", 0): 2}
    result = identify_languages(docs, LanguageModel({"ka": b""}))
    assert to_multiset(result.select("language", "score")) == to_multiset(
        [("ka", 1), ("und", 0)]
    )
