"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble with the nodes of all trees stored in parallel arrays.

    A row moves from a node to ``left[node]`` if its ``feature[node]`` is at most ``threshold[node]``, and otherwise to
    ``left[node] + 1``. Leaves point to themselves, so all rows can traverse all trees in a fixed number of steps.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return self.prior + self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(features))


@dataclass
class _Node:
    value: float
    left: int
    feature: int = 0
    threshold: float = np.inf


@dataclass(frozen=True)
class Booster:
    """Newton boosting of the logistic loss on quantile bins (Chen and Guestrin 2016)."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.2
    bins: int = 256
    shrinkage: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> TreeEnsemble:
        """Fit an ensemble with per-feature monotonic constraints: 1 non-decreasing, -1 non-increasing, 0 none.

        If the input is empty or has only one class, the ensemble predicts the smoothed positive rate for every row.
        """
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        nodes: list[_Node] = []
        roots = []
        if 0 < labels.sum() < len(labels):
            bin_edges = [self._edges(column) for column in features.T]
            binned = np.column_stack(
                [
                    np.searchsorted(edges, column)
                    for edges, column in zip(bin_edges, features.T)
                ]
            )
            margin = np.full(len(labels), prior)
            for _ in range(self.trees):
                roots.append(len(nodes))
                probs = sigmoid(margin)
                stats = np.column_stack(
                    [labels - probs, probs * (1 - probs), np.ones(len(labels))]
                )
                margin += self._grow(
                    nodes, features, binned, stats, np.array(constraints)
                )
        return TreeEnsemble(
            prior,
            self.depth,
            np.array(roots, int),
            np.array([node.feature for node in nodes], int),
            np.array([node.threshold for node in nodes], float),
            np.array([node.left for node in nodes], int),
            np.array([node.value for node in nodes], float),
        )

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Compute bin edges. Half are quantiles; the rest are evenly spaced so that sparse ranges are covered too."""
        fractions = np.linspace(0, 1, self.bins // 2, endpoint=False)[1:]
        return np.unique(
            np.concatenate(
                [
                    np.quantile(column, fractions),
                    column.min() + fractions * np.ptp(column),
                ]
            )
        )

    def _grow(
        self,
        nodes: list[_Node],
        features: np.ndarray,
        binned: np.ndarray,
        stats: np.ndarray,
        constraints: np.ndarray,
    ) -> np.ndarray:
        """Append one tree to ``nodes`` and return its output for each row.

        ``stats`` holds each row's negative gradient, Hessian and a count of 1. A split on a constrained feature bounds
        both subtrees at the midpoint of the child values, which makes the whole tree monotonic, not just that split.
        """
        output = np.empty(len(binned))
        nodes.append(_Node(0.0, len(nodes)))
        stack = [(nodes[-1], np.arange(len(binned)), -np.inf, np.inf, 0)]
        while stack:
            node, rows, low, high, depth = stack.pop()
            node.value = output[rows] = (
                self.rate * self._leaf(stats[rows].sum(axis=0), low, high)[0]
            )
            split = depth < self.depth and self._best_split(
                binned[rows], stats[rows], constraints, low, high
            )
            if not split:
                continue
            node.feature, split_bin, midpoint = split
            is_left = binned[rows, node.feature] <= split_bin
            values = features[rows, node.feature]
            node.threshold, node.left = (
                values[is_left].max() + values[~is_left].min()
            ) / 2, len(nodes)
            lower = (low, midpoint)
            upper = (midpoint, high)
            inherited = (low, high)
            child_bounds = {
                1: (lower, upper),
                -1: (upper, lower),
                0: (inherited, inherited),
            }[constraints[node.feature]]
            for mask, bounds in zip((is_left, ~is_left), child_bounds):
                nodes.append(_Node(0.0, len(nodes)))
                stack.append((nodes[-1], rows[mask], *bounds, depth + 1))
        return output

    def _leaf(
        self, stats: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds for the summed ``stats``, and its loss reduction."""
        gradient = stats[0]
        hessian = stats[1] + self.shrinkage
        value = np.clip(gradient / hessian, low, high)
        return value, gradient * value - hessian * value**2 / 2

    def _best_split(
        self,
        binned: np.ndarray,
        stats: np.ndarray,
        constraints: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and child-value midpoint of the best valid split, or None if none qualifies."""
        histograms = [
            [np.bincount(column, weights, self.bins) for column in binned.T]
            for weights in stats.T
        ]
        left_stats = np.cumsum(histograms, axis=2)
        right_stats = left_stats[:, :, -1:] - left_stats
        (left, left_gain), (right, right_gain) = self._leaf(
            left_stats, low, high
        ), self._leaf(right_stats, low, high)
        is_valid = (np.minimum(left_stats[2], right_stats[2]) >= self.min_leaf_rows) & (
            constraints[:, None] * (right - left) >= 0
        )
        gain = np.where(
            is_valid,
            left_gain + right_gain - self._leaf(stats.sum(axis=0), low, high)[1],
            -np.inf,
        )
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (int(best[0]), int(best[1]), (left[best] + right[best]) / 2)
            if gain[best] >= self.min_gain
            else None
        )
