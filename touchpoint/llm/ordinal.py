"""Cumulative-link ordinal regression with one score per text and ordered grade thresholds.

The probability that a text has grade ``k`` or higher is ``sigmoid(score - thresholds[k - 1])``
(McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from touchpoint.llm.text_features import FEATURE_BITS

_ROUNDS = 8
_FIRST_ROUND_FEATURES = 16
_STEPS = 150
_LEARNING_RATE = 0.1
_MOMENTUM, _MEMORY = 0.8, 0.98


@dataclass(frozen=True)
class OrdinalModel:
    """Sparse ordinal model. ``features`` holds the sorted ids of features with nonzero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def scores(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        row_indices, col_indices = _find_feature_occurrences(rows, self.features)
        return np.bincount(row_indices, self.weights[col_indices], len(rows))

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return ``P(grade >= k)`` for each score and grade ``k``, plus a final column of zeros."""
        return _compute_tail_probabilities(scores, self.thresholds)


def fit_ordinal_model(
    rows: Sequence[np.ndarray], ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Maximise the likelihood of ``ratings`` under an L1 ``penalty`` on the weights.

    Each feature's penalty is divided by its log odds ratio (Wang and Manning, "Baselines and
    Bigrams", 2012). Uninformative words get zero weight, so long texts do not accumulate noise.
    Each round adds the features with the largest gradients relative to their penalty and refits.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    counts_below = np.cumsum(np.bincount(ranks))[:-1]
    model = OrdinalModel(
        grades,
        np.log(counts_below / (len(ranks) - counts_below)),
        np.arange(0),
        np.zeros(0),
    )
    if len(grades) < 2:
        return model
    log_odds = _log_odds_ratios(rows, ranks)
    for round_number in range(_ROUNDS):
        score_grads, _ = _compute_gradients(model.scores(rows), model.thresholds, ranks)
        scaled_grads = np.abs(_sum_by_feature(rows, score_grads)) * log_odds
        scaled_grads[model.features] = 0
        candidates = np.flatnonzero(scaled_grads > penalty)
        new_features = candidates[
            np.argsort(-scaled_grads[candidates])[
                : _FIRST_ROUND_FEATURES << round_number
            ]
        ]
        features = np.union1d(model.features, new_features)
        model = _run_proximal_adam(
            model, rows, ranks, features, penalty / log_odds[features]
        )
    return model


def _run_proximal_adam(
    initial_model: OrdinalModel,
    rows: Sequence[np.ndarray],
    ranks: np.ndarray,
    features: np.ndarray,
    penalties: np.ndarray,
) -> OrdinalModel:
    """Run proximal Adam, fitting threshold gaps in log space to keep the thresholds ordered."""
    row_indices, col_indices = _find_feature_occurrences(rows, features)
    params = np.r_[
        np.zeros(len(features)),
        initial_model.thresholds[0],
        np.log(np.diff(initial_model.thresholds)),
    ]
    weights, first_threshold, log_gaps = np.split(
        params, [len(features), len(features) + 1]
    )
    weights[np.searchsorted(features, initial_model.features)] = initial_model.weights
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        thresholds = np.cumsum(np.r_[first_threshold, np.exp(log_gaps)])
        scores = np.bincount(row_indices, weights[col_indices], len(rows))
        score_grads, threshold_grads = _compute_gradients(scores, thresholds, ranks)
        gap_grads = np.cumsum(threshold_grads[::-1])[::-1] * np.r_[1, np.exp(log_gaps)]
        gradient = np.r_[
            np.bincount(col_indices, score_grads[row_indices], len(features)), gap_grads
        ]
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        step_sizes = _LEARNING_RATE / np.sqrt(
            second_moment / (1 - _MEMORY**step) + 1e-4
        )
        params -= step_sizes * first_moment
        weights -= np.clip(
            weights, *np.outer([-1, 1], step_sizes[: len(features)] * penalties)
        )
    thresholds = np.cumsum(np.r_[first_threshold, np.exp(log_gaps)])
    is_nonzero = weights != 0
    return OrdinalModel(
        initial_model.grades, thresholds, features[is_nonzero], weights[is_nonzero]
    )


def _compute_tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(
        (scores[:, None] - np.r_[-np.inf, thresholds, np.inf]) / 2
    )


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    tail_probs = _compute_tail_probabilities(scores, thresholds)
    row_indices = np.arange(len(ranks))
    p_at_least = tail_probs[row_indices, ranks]
    p_above = tail_probs[row_indices, ranks + 1]
    gap_term = 1 / np.expm1(np.diff(np.r_[-np.inf, thresholds, np.inf]))[ranks]
    lower_grads, upper_grads = (
        np.bincount(ranks, v) for v in (1 - p_at_least + gap_term, p_above + gap_term)
    )
    return p_at_least + p_above - 1, lower_grads[1:] - upper_grads[:-1]


def _log_odds_ratios(rows: Sequence[np.ndarray], ranks: np.ndarray) -> np.ndarray:
    """Return each feature's maximum absolute log odds ratio across the grade thresholds."""
    total_counts = _sum_by_feature(rows, np.ones(len(rows)))
    max_ratios = np.float32(0)
    for rank in range(1, ranks.max() + 1):
        counts_above = _sum_by_feature(rows, ranks >= rank)
        fraction_above = np.float32(np.mean(ranks >= rank))
        ratios = np.log1p(counts_above / fraction_above) - np.log1p(
            (total_counts - counts_above) / (1 - fraction_above)
        )
        max_ratios = np.maximum(max_ratios, np.abs(ratios))
    return max_ratios


def _sum_by_feature(rows: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over the rows that contain each feature."""
    totals = np.zeros(1 << FEATURE_BITS, np.float32)
    for features, value in zip(rows, values.astype(np.float32)):
        totals[features] += value
    return totals


def _find_feature_occurrences(
    rows: Sequence[np.ndarray], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into ``features`` for each occurrence of a listed feature."""
    is_selected = np.zeros(1 << FEATURE_BITS, bool)
    is_selected[features] = True
    matches = [row[is_selected[row]] for row in rows]
    row_indices = np.repeat(np.arange(len(rows)), list(map(len, matches)))
    return row_indices, np.searchsorted(features, np.concatenate(matches))
