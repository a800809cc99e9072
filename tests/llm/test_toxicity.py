"""Tests that the recurrent network learns toxicity from document labels and scores full texts."""

import random

import numpy as np
import pytest

from funnelmart.llm import queries
from funnelmart.llm.recurrent import ForwardPass, init_weights
from funnelmart.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from funnelmart.llm.toxicity_model import NetworkSettings, TextWindows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    make_texts,
)
from tests.support import to_multiset, make_df

LABELS_SCHEMA = "doc_id bigint, toxic bigint, hash string"


def generate_toxic_text(seed, suffixes=("y", "ish", "er", "head")):
    """Generate text containing synthetic insults."""
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(60), "grobnax" + rng.choice(suffixes))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (100 + n, generate_text(n, 60) if n % 4 else generate_toxic_text(n))
        for n in range(120)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(120)] + [
        (1, 0),
        (2, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, LABELS_SCHEMA, labels * 2),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 2, 0).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(weights, inputs).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs).logits @ logit_grads
            values[index] += 1e-7
            numerical_grad = (
                ForwardPass(weights, inputs).logits @ logit_grads - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_every_word_appears_in_two_windows_of_its_own_text():
    sizes = [0, 1, 16, 17, 32, 75]
    texts = [
        " ".join(f"t{text_index}w{n}" for n in range(size))
        for text_index, size in enumerate(sizes)
    ]
    windows = TextWindows(make_texts(texts), NetworkSettings())
    words = [*windows.words.to_arrow().to_pylist(), None]
    for text, start, stop in zip(texts, windows.offsets, windows.offsets[1:]):
        window_words = [
            words[index] for index in windows.read(np.arange(start, stop)).ravel()
        ]
        assert window_words and sorted(filter(None, window_words)) == sorted(
            text.encode().split() * 2
        )


def test_classifies_held_out_documents(spark, large_tables):
    true_labels = dict(read_stored_rows(large_tables, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    positive_rates = [
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_detects_toxicity_at_end_of_long_text_and_in_unseen_word_forms(spark, model):
    toxic_rows = [
        (20, f"{generate_text(1, 30_000)} {generate_toxic_text(500)}"),
        (21, generate_toxic_text(501, ["ing", "ed"]).upper()),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + toxic_rows)
    filtered_df = drop_toxic(docs, model, 0.7)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_ROWS
    )


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [generate_toxic_text(600), None, generate_text(601, 45), ""]
    individual_scores = [model.score(make_texts([text]))[0] for text in texts]
    assert model.score(make_texts(texts)) == pytest.approx(individual_scores, abs=1e-5)


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (model.score(make_texts([generate_toxic_text(1), None])) < 0.01).all()
