"""Histogram gradient-boosted trees for binary classification, fitted on a bounded sample."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cartcast.functions.sql import number

_BINS = 64

# L2 regularization: added to each node's hessian to shrink the values of leaves with few samples.
_L2 = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, flattened into one array row per tree.

    Node `i` routes a sample to node `2i + 2` if its feature exceeds the threshold in `cuts`, and
    to `2i + 1` otherwise. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    bias: float

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's log-odds. Each level is vectorized over all samples and trees."""
        n_trees, n_internal = self.cuts.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.cuts[tree, node])
        return self.bias + self.leaves[tree, node - n_internal].sum(axis=1)

    def margin_sql(self, features: Sequence[str]) -> str:
        """Build the SQL equivalent of `margins` over the given feature expressions."""
        n_trees, n_internal = self.cuts.shape

        def node_to_sql(tree: int, node: int) -> str:
            if node >= n_internal:
                return number(self.leaves[tree, node - n_internal])
            left = node_to_sql(tree, 2 * node + 1)
            if np.isinf(self.cuts[tree, node]):
                return left
            condition = f"{features[self.features[tree, node]]} > {number(self.cuts[tree, node])}"
            return f"CASE WHEN {condition} THEN {node_to_sql(tree, 2 * node + 2)} ELSE {left} END"

        terms = [number(self.bias), *(node_to_sql(tree, 0) for tree in range(n_trees))]
        return f"({' + '.join(terms)})"

    def as_json(self) -> dict:
        thresholds = np.where(np.isinf(self.cuts), None, self.cuts)
        arrays = {"features": self.features, "cuts": thresholds, "leaves": self.leaves}
        return {name: values.tolist() for name, values in arrays.items()} | {
            "bias": self.bias
        }

    @classmethod
    def from_json(cls, data: dict) -> "BoostedTrees":
        thresholds = np.array(data["cuts"], float)
        thresholds[np.isnan(thresholds)] = np.inf
        return cls(
            np.array(data["features"]),
            thresholds,
            np.array(data["leaves"]),
            data["bias"],
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.3,
    min_gain: float = 0.5,
) -> BoostedTrees:
    """Minimize the logistic loss with Newton steps, choosing splits from gradient histograms.

    Ties go to the first feature and the lowest threshold. With no samples, every margin is 0.
    """
    edges = np.array([_compute_bin_edges(values) for values in samples.T])
    binned = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((n_trees, 2**depth - 1), np.int64)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((n_trees, 2**depth))

    margins = np.full(len(samples), bias)
    for tree in range(n_trees):
        probability = sigmoid(margins)
        residual, hessian = labels - probability, probability * (1 - probability)
        node_idx = np.zeros(len(samples), np.int64)
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                binned, node_idx, 2**level, residual, hessian, min_gain
            )
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, nodes], thresholds[tree, nodes] = (
                feature,
                edges[feature, split_bin],
            )
            node_idx = 2 * node_idx + (
                binned[np.arange(len(samples)), feature[node_idx]] > split_bin[node_idx]
            )
        sums = [
            np.bincount(node_idx, weights, 2**depth) for weights in (residual, hessian)
        ]
        leaves[tree] = learning_rate * sums[0] / (sums[1] + _L2)
        margins += leaves[tree, node_idx]
    return BoostedTrees(features, thresholds, leaves, bias)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between observed values, and infinity for the last bin."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > _BINS:
        quantile = np.cumsum(counts)[:-1] * _BINS // len(values)
        midpoints = midpoints[np.diff(quantile, prepend=0) > 0]
    return np.concatenate((midpoints, np.full(_BINS - len(midpoints), np.inf)))


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    min_gain: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the left child's last bin for each node in one level."""
    n_features = binned.shape[1]
    hist_idx = (
        (node_idx[:, None] * n_features + np.arange(n_features)) * _BINS + binned
    ).ravel()

    def sum_left_and_total(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histogram = np.bincount(
            hist_idx, weights.repeat(n_features), n_nodes * n_features * _BINS
        )
        left = histogram.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)
        return left, left[:, :, -1:]

    (g, total_g), (h, total_h) = sum_left_and_total(residual), sum_left_and_total(
        hessian
    )
    gain = (
        g**2 / (h + _L2)
        + (total_g - g) ** 2 / (total_h - h + _L2)
        - total_g**2 / (total_h + _L2)
    )
    gain = gain.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _BINS)
    return feature, np.where(gain.max(axis=1) > min_gain, split_bin, _BINS - 1)
