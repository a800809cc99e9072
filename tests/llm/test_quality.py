"""Test the quality classifier, trained only on positive (trusted) and unlabelled documents."""

import numpy as np
import pytest

from funnelmart.llm import queries
from funnelmart.llm.quality import (
    extract_text_features,
    drop_low_quality,
    fit_quality_model,
    non_negative_risk_gradients,
    score_quality,
)
from funnelmart.llm.text_features import FEATURES, measure
from funnelmart.llm.training import sigmoid
from funnelmart.session import write_scratch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    make_texts,
)
from tests.support import to_multiset, make_df


def generate_low_quality_text(seed):
    """Generate synthetic text degraded with symbols, all caps or repetition."""
    words = generate_text(seed, 80).split()
    return ["$$ ".join(words), " ".join(words).upper(), " ".join(words[:4] * 20)][
        seed % 3
    ]


def test_features_match_hand_computed_values():
    features = measure(make_texts(["Go go", "go go go go\n#1!", None]))
    expected = dict(letters=8 / 15, spaces=3 / 15, short_words=1, doubled_words=3 / 5)
    expected |= dict.fromkeys(
        ["digits", "newlines", "other_punctuation", "symbols"], 1 / 15
    )
    expected |= dict(repeated_trigrams=1 / 5, log_words=np.log(6))
    assert features[1] == pytest.approx([expected.get(name, 0) for name in FEATURES])
    assert not features[2].any()


@pytest.mark.parametrize("prior, shift", [(0.3, 0), (0.9, 3)])
def test_non_negative_risk_gradients_match_finite_differences(prior, shift):
    def objective(logits):
        positive, unlabelled = np.split(sigmoid(logits), [4])
        negative_class_risk = unlabelled.mean() - prior * positive.mean()
        assert (negative_class_risk < 0) == bool(shift)
        return (
            -negative_class_risk
            if shift
            else prior * (1 - positive).mean() + negative_class_risk
        )

    logits = np.random.default_rng(0).normal(size=10) + shift * (np.arange(10) < 4)
    numerical_gradients = [
        (objective(logits + step) - objective(logits)) / 1e-7
        for step in np.eye(10) * 1e-7
    ]
    gradients = non_negative_risk_gradients(prior, *np.split(sigmoid(logits), [4]))
    assert np.concatenate(gradients) == pytest.approx(numerical_gradients, abs=1e-6)


@pytest.mark.parametrize("good", [300, 850])
def test_estimates_prior_and_drops_low_quality_without_negative_labels(spark, good):
    rows = [
        (n, generate_text(n, 40 + n % 90) if n < good else generate_low_quality_text(n))
        for n in range(1000)
    ]
    trusted = make_df(spark, "doc_id bigint", [(n,) for n in [*range(200), 0, None]])
    model = fit_quality_model(
        write_scratch(extract_text_features(documents(spark, rows))), trusted
    )
    assert model.prior == pytest.approx(good / 1000, abs=0.04)
    retained_ids = {
        row.doc_id
        for row in drop_low_quality(documents(spark, rows), model, 0.3).collect()
    }
    assert max(retained_ids) < good and len(retained_ids) > 0.98 * good

    scored = score_quality(
        extract_text_features(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in scored) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert all(0 <= row.quality <= bool((row.text or "").split()) for row in scored)


def test_classifies_held_out_documents(spark, large_tables):
    true_labels = dict(read_stored_rows(large_tables, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, large_tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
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
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.99


def test_scores_are_neutral_without_trusted_rows(spark):
    empty_features = extract_text_features(documents(spark, []))
    model = fit_quality_model(empty_features, empty_features)
    assert score_quality(empty_features, model).collect() == []
    assert model.score(
        measure(make_texts([generate_low_quality_text(1), generate_text(1, 50), None]))
    ).tolist() == [0.5, 0.5, 0]
