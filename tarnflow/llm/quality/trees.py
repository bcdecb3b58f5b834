"""Gradient-boosted trees for binary classification, stored as flat node arrays.

Splits are chosen on histograms by the second-order gain of Chen and Guestrin, "XGBoost: a scalable
tree boosting system" (KDD 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters controlling ensemble size and regularization."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 3
    penalty: float = 2.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, where node ``n`` has children ``2n+1`` and ``2n+2``.

    A point goes right if its ``feature`` exceeds the ``threshold``, which is infinite for unsplit
    nodes. The ``value`` of the leaf it reaches is added to its log odds.
    """

    base_log_odds: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return positive-class probabilities, using a vectorized level-by-level traversal."""
        trees = np.arange(len(self.feature))
        rows = np.arange(len(points))[:, None]
        node = np.zeros((len(points), len(trees)), np.int64)
        for _ in range(self.feature.shape[1].bit_length()):
            goes_right = (
                points[rows, self.feature[trees, node]] > self.threshold[trees, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(self.base_log_odds + self.value[trees, node].sum(axis=1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_bin_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return ``n_bins`` thresholds that split the distinct values evenly; the last is infinite."""
    distinct = np.unique(values)
    thresholds = np.full(n_bins, np.inf)
    if len(distinct) > 1:
        lower = np.unique(
            np.linspace(0, len(distinct) - 2, n_bins - 1).round().astype(int)
        )
        thresholds[: len(lower)] = (distinct[lower] + distinct[lower + 1]) / 2
    return thresholds


class _TreeGrower:
    """Bins the features once, then fits a tree to the gradients of each boosting round."""

    def __init__(
        self, points: np.ndarray, directions: Sequence[int], settings: BoostingConfig
    ):
        self.settings = settings
        self.directions = np.asarray(directions)
        self.cuts = np.array(
            [_compute_bin_thresholds(column, settings.bins) for column in points.T]
        )
        self.binned = np.array(
            [np.searchsorted(*pair) for pair in zip(self.cuts, points.T)]
        )

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple[float, float]
    ):
        """Return the best split's feature, last left bin and child values, or None if no gain."""
        n_bins = self.settings.bins
        penalty = self.settings.penalty
        binned = self.binned[:, rows]
        histograms = [
            [np.bincount(col, stat, n_bins) for col in binned]
            for stat in stats[:, rows]
        ]
        left = np.cumsum(histograms, axis=2)
        gradient, hessian, count = np.stack([left, left[:, :, -1:] - left], axis=1)
        values = np.clip(-gradient / (hessian + penalty), *bounds)
        loss = (gradient * values + (hessian + penalty) * values**2 / 2).sum(axis=0)
        is_valid = (count.min(axis=0) >= self.settings.min_leaf_rows) & (
            self.directions[:, None] * (values[1] - values[0]) >= 0
        )
        gain = np.where(is_valid, loss[:, -1:] - loss, 0)
        feature, last_bin = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (feature, last_bin, values[:, feature, last_bin])
            if gain.max() > 1e-9
            else None
        )

    def grow(self, gradient: np.ndarray, hessian: np.ndarray) -> tuple[np.ndarray, ...]:
        """Fit a tree and return its features, thresholds, node values and per-point predictions."""
        n_internal = 2**self.settings.depth - 1
        features = np.zeros(n_internal, np.int64)
        thresholds = np.full(n_internal, np.inf)
        values = np.zeros(2 * n_internal + 1)
        bounds = [(-np.inf, np.inf)]
        stats = np.array([gradient, hessian, np.ones_like(gradient)])
        node_ids = np.zeros(len(gradient), np.int64)
        for node in range(n_internal):
            rows = np.flatnonzero(node_ids == node)
            children = [2 * node + 1, 2 * node + 2]
            node_ids[rows], values[children] = children[0], values[node]
            child_bounds = [bounds[node]] * 2
            if split := self._best_split(rows, stats, bounds[node]):
                feature, last_bin, values[children] = split
                features[node], thresholds[node] = feature, self.cuts[feature, last_bin]
                node_ids[rows] += self.binned[feature, rows] > last_bin
                if direction := self.directions[feature]:
                    # Bound both subtrees at the midpoint so later splits preserve monotonicity.
                    (lower, upper), midpoint = bounds[node], values[children].mean()
                    child_bounds = [(lower, midpoint), (midpoint, upper)][::direction]
            bounds += child_bounds
        values *= self.settings.learning_rate
        return features, thresholds, values, values[node_ids]


def fit_forest(
    points: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingConfig,
) -> Forest:
    """Fit boosted trees with logistic loss, starting from the smoothed positive-label rate.

    Predictions are non-decreasing in features with direction 1 and non-increasing in those with -1.
    """
    grower = _TreeGrower(points, directions, settings)
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), base_log_odds)
    trees = []
    for _ in range(settings.trees):
        predicted = _sigmoid(log_odds)
        *tree, updates = grower.grow(predicted - labels, predicted * (1 - predicted))
        trees.append(tree)
        log_odds += updates
    return Forest(base_log_odds, *map(np.array, zip(*trees)))
