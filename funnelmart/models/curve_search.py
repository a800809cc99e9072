"""Select the response curves and baseline for one daily series, using only its training data."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle, pairwise, product
from typing import NamedTuple

import numpy as np

from funnelmart.functions.dates import DAYS_PER_WEEK

CARRY_OVER_WEEKS = 8

_DECAYS = np.arange(10) / 10
_ADSTOCK_KERNELS = [
    decay ** np.arange(CARRY_OVER_WEEKS * DAYS_PER_WEEK) for decay in _DECAYS
]
# Half-saturation points are multiples of the channel's mean adstock on the training days.
_HALF_SATURATION_MULTIPLES = np.array([0.5, 0.7, 1.0, 1.4, 2.0, 4.0])
_SHAPES = np.array([1.0, 1.5, 2.0, 3.0])
# Each validation fold trains on the days up to one fraction and predicts those up to the next.
_FOLD_FRACTIONS = (0.55, 0.7, 0.85, 1.0)
_MIN_DAYS_PER_TERM = 3
_MIN_IMPROVEMENT = 1e-9
# Singular values below this fraction of the largest are treated as 0.
_RANK_CUTOFF = 1e-10
# Relative tolerance below which a difference of sums of squares is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


class ResponseCurve(NamedTuple):
    """Adstock decay and Hill saturation parameters for a channel."""

    decay: float | None = None
    half_saturation: float | None = None
    shape: float | None = None


class _CurveGrid:
    """Grid of candidate response curves for one channel, built from its daily exposure."""

    def __init__(self, exposure: np.ndarray, is_train: np.ndarray):
        adstock = np.asarray_chkfinite(
            [
                np.convolve(exposure, kernel)[: len(exposure)][is_train]
                for kernel in _ADSTOCK_KERNELS
            ]
        )
        means = adstock.mean(axis=1)
        nonzero = means != 0
        self._decays = _DECAYS[nonzero]
        self._means = means[nonzero]
        self._carried = adstock[nonzero]
        self._axes = (len(self._decays), len(_HALF_SATURATION_MULTIPLES), len(_SHAPES))
        self.size = int(np.prod(self._axes))

    def curve(self, flat_idx: int) -> ResponseCurve:
        decay_idx, multiple_idx, shape_idx = np.unravel_index(flat_idx, self._axes)
        half_saturation = (
            _HALF_SATURATION_MULTIPLES[multiple_idx] * self._means[decay_idx]
        )
        return ResponseCurve(
            self._decays[decay_idx], half_saturation, _SHAPES[shape_idx]
        )

    def fill(self, responses: np.ndarray) -> None:
        """Fill ``responses`` in place, with one row per curve and one column per training day."""
        adstock_powers = (self._carried / self._means[:, None])[
            :, None, None
        ] ** _SHAPES[:, None]
        half_saturation_powers = (_HALF_SATURATION_MULTIPLES[:, None] ** _SHAPES)[
            :, :, None
        ]
        grid_view = responses.reshape(*self._axes, -1)
        np.divide(
            adstock_powers,
            np.add(adstock_powers, half_saturation_powers, out=grid_view),
            out=grid_view,
        )


class _CurveSearch:
    """Greedy search for response curves over the first ``len(label)`` training days.

    ``responses`` has one row per candidate curve, and ``channel_slices`` maps each channel to its
    rows. Least squares only needs inner products over the days. These are computed once and reused
    across baselines, so evaluating a channel's candidates needs no further pass over the data.
    """

    def __init__(
        self,
        label: np.ndarray,
        responses: np.ndarray,
        channel_slices: Mapping[str, slice],
    ):
        self._label = label
        self._curves = responses[:, : len(label)]
        self._spans = channel_slices
        self._squares = np.vecdot(self._curves, self._curves)
        self._products = {}

    def _products_with(self, curve_idx: int) -> np.ndarray:
        if curve_idx not in self._products:
            self._products[curve_idx] = self._curves @ self._curves[curve_idx]
        return self._products[curve_idx]

    def picks(self, baseline: np.ndarray) -> dict[str, int]:
        """Select at most one row of ``responses`` per channel, keeping all curve weights positive.

        Cycles through the channels, giving each the curve that best explains the residual of all
        other terms, until no channel improves the fit.
        """
        label = self._label
        basis, singular_values, _ = np.linalg.svd(
            baseline[: len(label)], full_matrices=False
        )
        cutoff = _RANK_CUTOFF * singular_values.max(initial=0)
        basis = basis[:, singular_values > cutoff]
        # sq_norms, label_dots and gram_rows are inner products after projecting out the baseline.
        projections = self._curves @ basis
        sq_norms = self._squares - np.einsum("ij,ij->i", projections, projections)
        label_dots = self._curves @ (label - basis @ (label @ basis))
        min_sq_norms = np.maximum(_ROUNDING_TOLERANCE * self._squares, cutoff**2)
        min_gain = _MIN_IMPROVEMENT * (label @ label)

        selected, explained_ss, num_converged = {}, 0.0, 0
        gram_rows = np.empty((len(self._spans), len(sq_norms)))
        for channel_idx, channel_slice in cycle(enumerate(self._spans.values())):
            if num_converged == len(self._spans):
                break
            num_converged += 1
            others = {
                other: curve_idx
                for other, curve_idx in selected.items()
                if other != channel_idx
            }
            other_gram = gram_rows.take(list(others), axis=0)
            other_indices = list(others.values())
            gram_inv = np.linalg.inv(other_gram.take(other_indices, axis=1))
            other_dots = label_dots.take(other_indices)
            cross_gram = other_gram[:, channel_slice]
            weights = gram_inv @ other_dots
            slopes = gram_inv @ cross_gram
            residual_sq_norms = np.maximum(
                sq_norms[channel_slice] - (slopes * cross_gram).sum(axis=0), 0
            )
            residual_dots = label_dots[channel_slice] - weights @ cross_gram
            best = int((residual_dots / (np.sqrt(residual_sq_norms) + 1e-6)).argmax())
            curve_idx = channel_slice.start + best
            if (
                curve_idx == selected.get(channel_idx)
                or residual_sq_norms[best] <= min_sq_norms[curve_idx]
            ):
                continue
            weight = residual_dots[best] / residual_sq_norms[best]
            candidate_ss = weights @ other_dots + weight * residual_dots[best]
            feasible = weight > 0 and (weights > weight * slopes[:, best]).all()
            if feasible and candidate_ss > explained_ss + min_gain:
                selected, explained_ss, num_converged = (
                    others | {channel_idx: curve_idx},
                    candidate_ss,
                    1,
                )
                gram_rows[channel_idx] = (
                    self._products_with(curve_idx)
                    - projections @ projections[curve_idx]
                )
        channel_names = list(self._spans)
        return {
            channel_names[channel_idx]: curve_idx
            for channel_idx, curve_idx in selected.items()
        }


def _fit_weights(
    label: np.ndarray,
    baseline: np.ndarray,
    responses: np.ndarray,
    selected: Mapping[str, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the baseline terms and selected curves by least squares on the first ``len(label)`` days.

    Returns the weights, baseline terms first, and the predictions for all training days.
    """
    design = np.column_stack([baseline, responses[list(selected.values())].T])
    weights = np.linalg.lstsq(design[: len(label)], label, _RANK_CUTOFF)[0]
    return weights, design @ weights


def fit_series(
    label: np.ndarray,
    is_train: np.ndarray,
    columns: Mapping[str, np.ndarray],
    baselines: Sequence[Sequence[str]],
    channels: Sequence[str],
) -> Iterator[tuple[str, float, ResponseCurve]]:
    """Yield ``(term, weight, curve)`` for the model with the lowest validation error.

    The arrays must cover consecutive days. Each of the ``baselines`` is evaluated without and then
    with the channels. Ties go to the earliest candidate, and the first is used if none can be
    validated. Baseline terms have an empty curve.
    """
    label = label[is_train]
    grids = {
        name: grid
        for name in channels
        if (grid := _CurveGrid(columns[name], is_train)).size
    }
    offsets = np.cumsum([0, *(grid.size for grid in grids.values())]).tolist()
    channel_slices = {
        name: slice(*bounds) for name, bounds in zip(grids, pairwise(offsets))
    }
    responses = np.empty((offsets[-1], len(label)))
    for name, grid in grids.items():
        grid.fill(responses[channel_slices[name]])
    fold_ends = [int(fraction * len(label)) for fraction in _FOLD_FRACTIONS]
    searches = {
        end: _CurveSearch(label[:end], responses, channel_slices) for end in fold_ends
    }

    def compute_validation_error(baseline: np.ndarray, with_channels: bool) -> float:
        """Return the total squared error across folds, or infinity if there are too few days."""
        if fold_ends[0] < _MIN_DAYS_PER_TERM * (
            baseline.shape[1] + with_channels * len(channel_slices)
        ):
            return np.inf
        error = 0.0
        for start, stop in pairwise(fold_ends):
            selected = searches[start].picks(baseline) if with_channels else {}
            _, predicted = _fit_weights(label[:start], baseline, responses, selected)
            error += np.sum((label - predicted)[start:stop] ** 2)
        return error

    candidates = [
        (
            terms,
            np.column_stack([columns[term][is_train] for term in terms]),
            with_channels,
        )
        for terms, with_channels in product(baselines, [False, True])
    ]
    terms, baseline, with_channels = min(
        candidates, key=lambda model: compute_validation_error(*model[1:])
    )
    selected = searches[len(label)].picks(baseline) if with_channels else {}
    curves = {
        name: grids[name].curve(idx - channel_slices[name].start)
        for name, idx in selected.items()
    }
    weights, _ = _fit_weights(label, baseline, responses, selected)
    for term, weight in zip([*terms, *selected], weights):
        yield term, weight, curves.get(term, ResponseCurve())
