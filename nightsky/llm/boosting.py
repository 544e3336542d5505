"""Gradient-boosted trees for binary classification, fitted on a bounded sample and evaluated as one SQL expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

from nightsky.llm.learning import sigmoid

_TREES_SCHEMA = (
    "array<struct<feature: array<int>, threshold: array<int>, leaf: array<double>>>"
)
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: node n routes a row to 2n + 2 if its feature exceeds the threshold."""

    trees: list[dict[str, list]]
    depth: int

    def margin_sql(self, features: str) -> str:
        """Return SQL for the log odds of an integer `features` array. The trees are embedded as a single literal."""
        child_sql = (
            f"2 * node + 1 + int({features}[tree.feature[node]] > tree.threshold[node])"
        )
        leaf_sql = f"aggregate(sequence(1, {self.depth}), 0, (node, level) -> {child_sql}) - {2**self.depth - 1}"
        trees_sql = f"from_json('{json.dumps(self.trees)}', '{_TREES_SCHEMA}')"
        return f"aggregate({trees_sql}, 0D, (margin, tree) -> margin + tree.leaf[{leaf_sql}])"

    def margins(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for tree in self.trees:
            nodes = np.zeros(len(features), int)
            for _ in range(self.depth):
                goes_right = features[rows, np.take(tree["feature"], nodes)] > np.take(
                    tree["threshold"], nodes
                )
                nodes = 2 * nodes + 1 + goes_right
            total += np.take(tree["leaf"], nodes - (2**self.depth - 1))
        return total


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting of the logistic loss, using histograms of small non-negative integer features."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        tree = {"feature": [], "threshold": []}
        nodes = np.zeros(len(labels), int)
        for level in range(depth):
            feature, threshold = _find_best_splits(
                features, residuals, hessians, nodes, 2**level
            )
            tree["feature"] += feature.tolist()
            tree["threshold"] += threshold.tolist()
            nodes = 2 * nodes + (
                features[np.arange(len(labels)), feature[nodes]] > threshold[nodes]
            )
        leaves = (
            learning_rate
            * np.bincount(nodes, residuals, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + _L2_PENALTY)
        )
        trees.append(tree | {"leaf": leaves.round(5).tolist()})
        margins += leaves[nodes]
    return BoostedTrees(trees, depth)


def _find_best_splits(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    shape = n_nodes, features.shape[1], features.max() + 1
    bin_indices = np.ravel_multi_index(
        (nodes[:, None], np.arange(shape[1]), features), shape
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(bin_indices, values.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + _L2_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY
    )
    return np.unravel_index(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), shape[1:]
    )
