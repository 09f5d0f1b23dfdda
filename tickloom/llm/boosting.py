"""Gradient-boosted trees for binary classification, fitted in memory on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of histogram bins. Features are integers below this; larger values are clipped to the last bin.
LEVELS = 48


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _levels(features: np.ndarray) -> np.ndarray:
    return np.clip(features, 0, LEVELS - 1).astype(np.int64)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored in heap order. A row goes right if its feature exceeds the node's threshold."""

    features: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        rows, margin, row_indices = (
            _levels(rows),
            np.zeros(len(rows)),
            np.arange(len(rows)),
        )
        for features, splits, leaves in zip(self.features, self.splits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(features).bit_length()):
                node = 2 * node + 1 + (rows[row_indices, features[node]] > splits[node])
            margin += leaves[node - len(features)]
        return _sigmoid(margin)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing each level by level from gradient histograms."""
    rows, (num_rows, num_features) = _levels(rows), rows.shape
    bins = rows + np.arange(num_features) * LEVELS
    row_indices = np.arange(num_rows)
    margin = np.zeros(num_rows)
    trees = []
    for _ in range(num_trees):
        predicted = _sigmoid(margin)
        gradient, hessian = labels - predicted, predicted * (1 - predicted)
        histogram_weights = [
            np.repeat(values, num_features) for values in (gradient, hessian)
        ]
        node = np.zeros(num_rows, np.int64)
        features = []
        splits = []
        for num_nodes in 2 ** np.arange(depth):
            index = (bins + node[:, None] * num_features * LEVELS).ravel()
            left_gradient, left_hessian = (
                np.bincount(index, values, num_nodes * num_features * LEVELS)
                .reshape(num_nodes, num_features, LEVELS)
                .cumsum(axis=2)
                for values in histogram_weights
            )
            right_gradient, right_hessian = (
                left[:, :, -1:] - left for left in (left_gradient, left_hessian)
            )
            gain = left_gradient**2 / (left_hessian + l2) + right_gradient**2 / (
                right_hessian + l2
            )
            feature, split = np.divmod(
                gain.reshape(num_nodes, -1).argmax(axis=1), LEVELS
            )
            node = 2 * node + (rows[row_indices, feature[node]] > split[node])
            features.append(feature)
            splits.append(split)
        leaves = (
            learning_rate
            * np.bincount(node, gradient, 2**depth)
            / (np.bincount(node, hessian, 2**depth) + l2)
        )
        margin += leaves[node]
        trees.append((np.concatenate(features), np.concatenate(splits), leaves))
    return BoostedTrees(*map(np.stack, zip(*trees)))
