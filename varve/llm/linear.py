"""Sparse logistic regression for a bounded sample of labelled texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from varve.llm.arrays import lengths_to_bounds, row_sums

_ITERATIONS = 300
_AUGMENTATION_COPIES = 4
_DROPOUT = 0.3


@dataclass(frozen=True)
class Examples:
    """Row ``i`` has the hashed features ``features[bounds[i]:bounds[i + 1]]`` and the dense inputs ``inputs[i]``."""

    features: np.ndarray
    bounds: np.ndarray
    inputs: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, bounds: np.ndarray) -> Examples:
        return cls(features, bounds, np.empty((len(bounds) - 1, 0)))

    def where(self, mask: np.ndarray) -> Examples:
        counts = np.diff(self.bounds)
        return Examples(
            self.features[np.repeat(mask, counts)],
            lengths_to_bounds(counts[mask]),
            self.inputs[mask],
        )

    def with_input(self, values: np.ndarray) -> Examples:
        return Examples(
            self.features, self.bounds, np.column_stack([self.inputs, values])
        )


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression weights for hashed features and dense inputs, plus a bias."""

    feature_weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    def probabilities(self, examples: Examples) -> np.ndarray:
        feature_scores = row_sums(
            self.feature_weights[examples.features], examples.bounds
        )
        return _sigmoid(
            feature_scores + examples.inputs @ self.input_weights + self.bias
        )


def fit_logistic(
    examples: Examples, labels: np.ndarray, n_features: int, l1: float, l2: float
) -> LinearModel:
    """Minimise the log loss with an elastic-net penalty using accelerated proximal gradient descent.

    Feature weights are non-negative, so benign text cannot mask an offending passage. Only features strongly
    associated with the positive label are candidates. Each row is replicated with random feature dropout, so that
    co-occurring words each receive their full weight. Returns a constant model if the labels are empty or all
    equal.
    """
    weights = np.zeros(n_features, np.float32)
    n_rows = len(labels)
    n_positives = int(labels.sum())
    prior = float(np.log((n_positives + 0.01) / (n_rows - n_positives + 1)))
    if n_positives in (0, n_rows):
        return LinearModel(weights, np.zeros(examples.inputs.shape[1]), prior)

    candidates, penalties = _select_features(examples, labels, n_features, l1)
    column_index = np.full(n_features, -1, np.int32)
    column_index[candidates] = np.arange(len(candidates))
    used = np.flatnonzero(column_index[examples.features] >= 0)
    rows, cols = np.searchsorted(examples.bounds, used, "right") - 1, column_index[
        examples.features[used]
    ].astype(int)
    replica, retained = np.nonzero(
        np.random.default_rng(0).random((_AUGMENTATION_COPIES, len(rows))) >= _DROPOUT
    )
    rows, cols = replica * n_rows + rows[retained], cols[retained]
    dense = np.tile(
        np.column_stack([examples.inputs, np.ones(n_rows)]), (_AUGMENTATION_COPIES, 1)
    )
    targets = np.tile(labels, _AUGMENTATION_COPIES)

    def forward(theta: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, theta[cols], len(dense))
            + dense @ theta[len(candidates) :]
        )

    def backward(row_grads: np.ndarray) -> np.ndarray:
        return (
            np.append(
                np.bincount(cols, row_grads[rows], len(candidates)), row_grads @ dense
            )
            / _AUGMENTATION_COPIES
        )

    l1_penalties = np.append(penalties, np.zeros(dense.shape[1]))
    l2_penalties = np.append(np.full(len(l1_penalties) - 1, l2), 0)
    lower_bounds = np.append(
        np.zeros(len(candidates)), np.full(dense.shape[1], -np.inf)
    )
    step_sizes = 1 / (backward(forward(np.ones(len(l1_penalties)))) / 4 + l2)
    theta = lookahead = np.append(np.zeros(len(l1_penalties) - 1), prior)
    for iteration in range(_ITERATIONS):
        gradient = (
            backward(_sigmoid(forward(lookahead)) - targets)
            + l2_penalties * lookahead
            + l1_penalties
        )
        prev_theta, theta = theta, np.maximum(
            lookahead - step_sizes * gradient, lower_bounds
        )
        lookahead = theta + iteration / (iteration + 3) * (theta - prev_theta)
    weights[candidates] = theta[: len(candidates)]
    return LinearModel(weights, theta[len(candidates) : -1], float(theta[-1]))


def _select_features(
    examples: Examples, labels: np.ndarray, n_features: int, l1: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose positive rate is significantly above the base rate, and their L1 penalties.

    Features that also occur in negative rows are penalised more, as in the adaptive lasso (Zou, 2006). Features whose
    gradient at the null model is smaller in magnitude than their penalty would stay at zero, so they are screened out
    (Tibshirani et al., 2012).
    """
    features, positives = np.unique(examples.where(labels).features, return_counts=True)
    total_counts = np.zeros(n_features, np.int32)
    np.add.at(total_counts, examples.features, np.int32(1))
    counts = total_counts[features]
    rate = labels.mean()
    residual = positives - rate * counts
    purity = residual / ((1 - rate) * (counts + 2))
    selected = (
        (positives > 1)
        & (residual > 2 * np.sqrt(rate * (1 - rate) * counts))
        & (residual * purity**2 > l1)
    )
    return features[selected], l1 / purity[selected] ** 2


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)
