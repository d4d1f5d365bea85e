"""Gradient-boosted decision trees with monotonic constraints, stored as flat NumPy arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from offerpath.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters.

    ``shrinkage`` is the L2 penalty on leaf values; ``bins`` caps the candidate splits per feature.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    shrinkage: float = 1.0
    min_leaf_rows: int = 3
    bins: int = 128


@dataclass(frozen=True)
class Forest:
    """Tree ensemble stored as one array per node field. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log odds. Traversal is vectorised over rows and trees at each level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.prior + self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(features))


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


class _Split(NamedTuple):
    feature: int
    last_bin: int
    middle: float


def _thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return candidate split thresholds: the midpoints between adjacent quantiles."""
    if not len(values):
        return values
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, n_bins), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


class _TreeBuilder:
    """Grows trees on binned features, each by a Newton step on the log loss (Friedman, 2001)."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        settings: BoostSettings,
    ):
        self.nodes: list[_Node] = []
        self.prior = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        self._labels = labels
        self._trends = constraints
        self._settings = settings
        self._thresholds = [_thresholds(column, settings.bins) for column in features.T]
        self._binned = np.array(
            list(map(np.searchsorted, self._thresholds, features.T))
        )
        self._margins = np.full(len(labels), self.prior)

    def grow(
        self, rows: np.ndarray, depth: int, low: float = -np.inf, high: float = np.inf
    ) -> int:
        """Build the subtree for ``rows`` and return its root index.

        Leaf values are clipped to ``[low, high]`` before the learning rate is applied. A split on
        a constrained feature divides that range between its children, so that no descendant leaf
        can violate monotonicity.
        """
        probs = sigmoid(self._margins[rows])
        row_stats = np.array(
            [self._labels[rows] - probs, probs * (1 - probs), np.ones(len(rows))]
        )
        split = self._best_split(rows, row_stats, low, high) if depth else None
        if split is None:
            value = self._settings.learning_rate * self._value(
                row_stats.sum(axis=1), low, high
            )
            self._margins[rows] += value
            self.nodes.append(_Node(0, 0.0, len(self.nodes), len(self.nodes), value))
        else:
            lower = (low, split.middle)
            upper = (split.middle, high)
            ranges = {
                1: (lower, upper),
                -1: (upper, lower),
                0: ((low, high), (low, high)),
            }
            left_range, right_range = ranges[self._trends[split.feature]]
            left_mask = self._binned[split.feature, rows] <= split.last_bin
            left = self.grow(rows[left_mask], depth - 1, *left_range)
            right = self.grow(rows[~left_mask], depth - 1, *right_range)
            threshold = self._thresholds[split.feature][split.last_bin]
            self.nodes.append(_Node(split.feature, threshold, left, right, 0.0))
        return len(self.nodes) - 1

    def _value(self, totals: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.clip(totals[0] / (totals[1] + self._settings.shrinkage), low, high)

    def _gain(self, totals: np.ndarray, low: float, high: float) -> np.ndarray:
        value = self._value(totals, low, high)
        return 2 * totals[0] * value - (totals[1] + self._settings.shrinkage) * value**2

    def _best_split(
        self, rows: np.ndarray, row_stats: np.ndarray, low: float, high: float
    ) -> _Split | None:
        """Return the valid split with the highest gain, or None if no split improves the loss.

        ``row_stats`` holds each row's residual, Hessian and a count of 1, which are summed per bin.
        """
        binned = self._binned[:, rows]
        n_bins = self._settings.bins
        histograms = [
            [np.bincount(column, stat, n_bins) for column in binned]
            for stat in row_stats
        ]
        left = np.cumsum(histograms, axis=2)
        parent = left[:, :, -1:]
        right = parent - left
        left_value = self._value(left, low, high)
        right_value = self._value(right, low, high)
        is_valid = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        is_valid &= self._trends[:, None] * (right_value - left_value) >= 0
        gains = self._gain(left, low, high) + self._gain(right, low, high)
        gains = np.where(is_valid, gains - self._gain(parent, low, high), 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        midpoint = (left_value[best] + right_value[best]) / 2
        return (
            _Split(int(best[0]), int(best[1]), midpoint) if gains[best] > 1e-6 else None
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostSettings = BoostSettings(),
) -> Forest:
    """Fit a model for the probability of label 1. With no training rows it always predicts 0.5.

    ``constraints`` gives each feature's monotonic constraint: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained.
    """
    builder = _TreeBuilder(features, labels, np.array(constraints), settings)
    roots = [
        builder.grow(np.arange(len(labels)), settings.depth)
        for _ in range(settings.trees)
    ]
    return Forest(
        np.array(roots),
        *map(np.array, zip(*builder.nodes)),
        settings.depth,
        builder.prior
    )
