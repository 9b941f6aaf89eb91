"""Cumulative-link (proportional odds) regression on sparse binary features.

A single weight vector scores each example, and ordered thresholds map the scores to grades:
``P(grade > k) = logistic(score - thresholds[k])`` (McCullagh, "Regression Models for Ordinal Data",
1980).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from runsift.llm.batches import concat_ranges, lengths_to_offsets

# Maximum number of zero-weight features to evaluate per round.
_MAX_CANDIDATES = 400

# Examples whose absolute gradient is at most this are ignored when selecting candidates.
_GRADIENT_TOLERANCE = 1e-3

# Number of examples per chunk when accumulating feature gradients.
_CHUNK_EXAMPLES = 1024

# Newton's method overshoots where the likelihood is flat, so its steps are clipped.
_MAX_STEP, _MAX_STEPS, _TOLERANCE = 2.0, 8, 0.02

# L2 penalties. The penalty on selected features only serves to keep their weights finite.
_SELECTED_RIDGE, _STANDING_RIDGE = 0.02, 0.1


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray  # Ascending.
    thresholds: np.ndarray  # Ascending; one between each pair of adjacent grades.
    weights: np.ndarray

    def scores(self, counts: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Score examples given their feature ``counts`` and a flat array of their ``features``."""
        row_indices = np.repeat(np.arange(len(counts)), counts)
        return np.bincount(row_indices, self.weights[features], len(counts))

    def tail_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """For each score, return ``P(grade >= k)`` for every grade ``k``, followed by a 0."""
        return _logistic(scores[:, None] - _pad_thresholds(self.thresholds))

    def expected_grades(self, scores: np.ndarray) -> np.ndarray:
        return -np.diff(self.tail_probabilities(scores), axis=1) @ self.grades


def fit_ordinal(
    counts: np.ndarray,
    features: np.ndarray,
    ratings: np.ndarray,
    n_features: int,
    forced_features: Sequence[int] = (),
    l0_penalty: float = 5.0,
    max_rounds: int = 30,
) -> OrdinalModel:
    """Maximise the log-likelihood minus ``l0_penalty`` for each nonzero weight.

    Unlike L1, an L0 penalty does not shrink the selected weights, so one highly predictive word can
    determine the grade of a long text. ``forced_features`` are exempt from the L0 penalty and get
    stronger L2 regularisation instead.

    The optimiser is deterministic coordinate descent over the active set and the best candidate
    features (Dedieu, Hazimeh and Mazumder, "Learning Sparse Classifiers", 2021).
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    tail_probs = 1 - np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds = _pad_thresholds(np.log((1 - tail_probs) / tail_probs))
    weights = np.zeros(n_features, np.float32)
    scores = np.zeros(len(ranks))
    penalties = dict.fromkeys(forced_features, (0.0, _STANDING_RIDGE))
    for _ in range(max_rounds):
        lower = thresholds[ranks]
        upper = thresholds[ranks + 1]
        prev_scores = scores.copy()
        candidates = _candidates(
            counts, features, weights, *_loss_derivatives(scores, lower, upper)
        )
        working_set = list(
            dict.fromkeys([*candidates, *np.flatnonzero(weights), *forced_features])
        )
        for feature, rows in zip(
            working_set, _examples_by_feature(counts, features, working_set)
        ):
            partial_scores = scores[rows] - weights[feature]
            weights[feature] = _fit_weight(
                float(weights[feature]),
                lower[rows] - partial_scores,
                upper[rows] - partial_scores,
                *penalties.get(feature, (l0_penalty, _SELECTED_RIDGE)),
            )
            scores[rows] = partial_scores + weights[feature]
        for rank in range(1, len(grades)):
            thresholds[rank] = _fit_threshold(
                scores[ranks == rank - 1], scores[ranks == rank], thresholds, rank
            )
        if np.abs(scores - prev_scores).max() < _TOLERANCE:
            break
    return OrdinalModel(grades, thresholds[1:-1], weights)


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _loss_derivatives(
    scores: np.ndarray | float, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of each example's loss, given its grade's two thresholds."""
    p_at_least = _logistic(scores - lower)
    p_above = _logistic(scores - upper)
    return p_at_least + p_above - 1, p_at_least * (1 - p_at_least) + p_above * (
        1 - p_above
    )


def _candidates(
    counts: np.ndarray,
    features: np.ndarray,
    weights: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the zero-weight features with the highest estimated gain, in descending order."""
    offsets = lengths_to_offsets(counts)
    active_rows = np.flatnonzero(np.abs(gradients) > _GRADIENT_TOLERANCE)
    feature_gradients = np.zeros(len(weights))
    feature_hessians = np.ones(len(weights))
    for start in range(0, len(active_rows), _CHUNK_EXAMPLES):
        rows = active_rows[start : start + _CHUNK_EXAMPLES]
        row_indices = np.repeat(rows, counts[rows])
        feature_ids = features[offsets[row_indices] + concat_ranges(counts[rows])]
        np.add.at(feature_gradients, feature_ids, gradients[row_indices])
        np.add.at(feature_hessians, feature_ids, hessians[row_indices])
    inactive_ids = np.flatnonzero((feature_gradients != 0) & (weights == 0))
    gains = feature_gradients[inactive_ids] ** 2 / feature_hessians[inactive_ids]
    return inactive_ids[np.argsort(-gains, kind="stable")[:_MAX_CANDIDATES]]


def _examples_by_feature(
    counts: np.ndarray, features: np.ndarray, feature_ids: list[int]
) -> Iterator[np.ndarray]:
    """For each feature in ``feature_ids``, yield the indices of the examples that contain it."""
    positions = np.flatnonzero(
        np.isin(features, np.array(feature_ids, features.dtype), kind="table")
    )
    positions = positions[np.argsort(features[positions], kind="stable")]
    rows = np.searchsorted(lengths_to_offsets(counts), positions, side="right") - 1
    bounds = (
        np.searchsorted(features[positions], feature_ids, side)
        for side in ("left", "right")
    )
    return (rows[start:stop] for start, stop in zip(*bounds))


def _fit_weight(
    weight: float,
    lower: np.ndarray,
    upper: np.ndarray,
    l0_penalty: float,
    l2_penalty: float,
) -> float:
    """Fit one weight by Newton's method, returning 0 if its gain does not cover ``l0_penalty``."""

    def loss(w: float) -> float:
        return (
            np.logaddexp(0, lower - w) + np.logaddexp(0, w - upper)
        ).sum() + l2_penalty * w**2 / 2

    for _ in range(_MAX_STEPS):
        gradients, hessians = _loss_derivatives(weight, lower, upper)
        step = (gradients.sum() + l2_penalty * weight) / (hessians.sum() + l2_penalty)
        weight -= max(-_MAX_STEP, min(step, _MAX_STEP))
        if abs(step) < _TOLERANCE:
            break
    return weight if not l0_penalty or loss(0) - loss(weight) > l0_penalty else 0.0


def _fit_threshold(
    lower_scores: np.ndarray,
    upper_scores: np.ndarray,
    thresholds: np.ndarray,
    rank: int,
) -> float:
    """Fit the threshold between two adjacent grades, preserving the order of the thresholds."""
    prev_threshold, threshold, next_threshold = thresholds[rank - 1 : rank + 2]
    grade_counts = np.array([len(lower_scores), len(upper_scores)])
    for _ in range(_MAX_STEPS):
        # A grade's probability has the factor 1 - exp(-gap), which keeps its thresholds separated.
        gaps = np.array([threshold - prev_threshold, next_threshold - threshold])
        gap_gradients = 1 / np.expm1(np.minimum(gaps, 50))
        p_over = _logistic(lower_scores - threshold)
        p_under = _logistic(threshold - upper_scores)
        gradient = (
            p_under.sum() - p_over.sum() + (grade_counts * gap_gradients) @ [-1, 1]
        )
        hessian = (
            p_under @ (1 - p_under)
            + p_over @ (1 - p_over)
            + grade_counts @ (gap_gradients + gap_gradients**2)
        )
        max_decrease, max_increase = np.minimum(gaps / 2, _MAX_STEP)
        threshold += np.clip(-gradient / (hessian + 1e-9), -max_decrease, max_increase)
    return threshold
