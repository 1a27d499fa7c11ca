"""Gradient-boosted trees over small integer features, trained in NumPy and scored in Spark SQL."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit

from tagtally.llm.calibration import sigmoid
from tagtally.llm.columns import let

_MAX_SPLIT = 63
_LEAF_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of perfect binary trees, stored one per array row.

    Node n has left child 2n + 1 and right child 2n + 2. Values above the split threshold go right.
    """

    features: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    def logit(self, feature_vector: Column) -> Column:
        """Return the logit for a feature array by summing its leaf value from each tree."""
        n_internal_nodes = self.features.shape[1]
        levels = lit(list(range(n_internal_nodes.bit_length())))
        trees_sql = ", ".join(
            f"struct({_array(features)} AS features, {_array(splits)} AS splits,"
            f" {_array(leaves, 'D')} AS leaves)"
            for features, splits, leaves in zip(*self)
        )

        def score_ensemble(values: Column) -> Column:
            def score_tree(tree: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    goes_right = values[tree.features[node]] > tree.splits[node]
                    return 2 * node + 1 + goes_right.cast("int")

                return tree.leaves[
                    aggregate(levels, lit(0), descend) - n_internal_nodes
                ]

            ensemble = expr(f"array({trees_sql})")
            return aggregate(
                ensemble, lit(0.0), lambda acc, tree: acc + score_tree(tree)
            )

        return let(feature_vector, score_ensemble)


def _array(values: np.ndarray, suffix: str = "") -> str:
    return f"array({', '.join(f'{value!r}{suffix}' for value in values.tolist())})"


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> tuple[BoostedTrees, np.ndarray]:
    """Fit trees by Newton boosting on the logistic loss.

    Return the model and the logit of every sample, including those with zero weight.
    """
    bins = np.clip(samples, 0, _MAX_SPLIT + 1)
    logits, trees = np.zeros(len(samples)), []
    for _ in range(n_trees):
        probs = sigmoid(logits)
        gradients = weights * (labels - probs)
        hessians = weights * probs * (1 - probs)
        nodes = np.zeros(len(samples), np.int64)
        features = []
        splits = []
        for level in range(depth):
            feature, split = _best_splits(bins, nodes, 1 << level, gradients, hessians)
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), feature[nodes]] > split[nodes]
            )
            features.append(feature)
            splits.append(split)
        leaves = learning_rate * np.bincount(nodes, gradients, 1 << depth)
        leaves /= np.bincount(nodes, hessians, 1 << depth) + _LEAF_PENALTY
        logits += leaves[nodes]
        trees.append((np.hstack(features), np.hstack(splits), leaves))
    return BoostedTrees(*map(np.array, zip(*trees))), logits


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and split threshold with the highest gain for each node in a level."""
    n_features, n_bins = bins.shape[1], _MAX_SPLIT + 2
    bin_ids = (
        (nodes[:, None] * n_features + np.arange(n_features)) * n_bins + bins
    ).ravel()

    def sum_left_right(values: np.ndarray) -> np.ndarray:
        hist = np.bincount(
            bin_ids, np.repeat(values, n_features), n_nodes * n_features * n_bins
        )
        left_sums = hist.reshape(n_nodes, n_features, n_bins).cumsum(axis=2)
        return np.stack(
            [left_sums[..., :-1], left_sums[..., -1:] - left_sums[..., :-1]]
        )

    gains = (
        sum_left_right(gradients) ** 2 / (sum_left_right(hessians) + _LEAF_PENALTY)
    ).sum(axis=0)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), n_bins - 1)
