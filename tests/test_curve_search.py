"""Tests that the curve search matches ordinary least squares without refitting for every trial."""

from unittest.mock import Mock

import numpy as np
import pytest

from funnelmart.models.curve_search import ResponseCurve, fit_series

DAYS = 200
CHANNELS = ["daily", "bursts", "copy", "steady", "late", "unused"]
BASELINES = [["intercept"], ["intercept", "trend", "never"]]


def compute_response(exposure, curve):
    adstock = np.convolve(exposure, curve.decay ** np.arange(56))[:DAYS]
    return adstock**curve.shape / (
        adstock**curve.shape + curve.half_saturation**curve.shape
    )


def generate_noisy_series(seed):
    """Generate revenue with two known channel effects, plus collinear channels and baseline terms."""
    rng = np.random.default_rng(seed)
    days = np.arange(DAYS)
    daily = rng.exponential(500, DAYS)
    bursts = rng.exponential(900, DAYS) * (days % 11 == 0)
    features = {
        "intercept": np.ones(DAYS),
        "trend": 55 + days / 365,
        "never": np.zeros(DAYS),
        "daily": daily,
        "bursts": bursts,
        "copy": daily,
        "steady": np.full(DAYS, 100.0),
        "late": 300.0 * (days > 0.9 * DAYS),
        "unused": np.zeros(DAYS),
    }
    true_effect = 9 * compute_response(
        daily, ResponseCurve(0.35, 800, 1.2)
    ) + 5 * compute_response(bursts, ResponseCurve(0.7, 300, 2))
    return 1000 + 10 * days + 1000 * true_effect + rng.normal(0, 100, DAYS), features


@pytest.mark.parametrize("seed", range(5))
def test_weights_match_least_squares_on_fitted_curves(seed):
    label, features = generate_noisy_series(seed)
    terms = list(fit_series(label, np.ones(DAYS, bool), features, BASELINES, CHANNELS))
    design_matrix = np.column_stack(
        [
            compute_response(features[t], curve) if t in CHANNELS else features[t]
            for t, _, curve in terms
        ]
    )
    weights = {term: weight for term, weight, _ in terms}
    expected = np.linalg.lstsq(design_matrix, label)[0]
    np.testing.assert_allclose(list(weights.values()), expected, rtol=1e-7, atol=1e-6)
    assert {"trend", "daily", "bursts"} <= weights.keys() and "unused" not in weights
    assert all(weights[name] > 0 for name in weights.keys() & CHANNELS)
    assert np.std(label - design_matrix @ expected) < 150


def test_design_matrix_is_factorized_per_model_not_per_trial(monkeypatch):
    solvers = {
        name: Mock(wraps=getattr(np.linalg, name)) for name in ("lstsq", "pinv", "svd")
    }
    for name, solver in solvers.items():
        monkeypatch.setattr(np.linalg, name, solver)
    label, features = generate_noisy_series(0)
    assert list(fit_series(label, np.ones(DAYS, bool), features, BASELINES, CHANNELS))
    # Each baseline is fitted with and without channels on three folds, then the best model is refitted.
    num_fits = len(BASELINES) * 2 * 3 + 1
    assert sum(solver.call_count for solver in solvers.values()) <= 2 * num_fits
