"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits and leaves use the second-order gain of Chen and Guestrin (2016), on features binned by quantile.
"""

from typing import NamedTuple

import numpy as np

_BINS = 64
_ROWS_PER_CHUNK = 2048


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per array row.

    The children of node i are 2i + 1 and 2i + 2, and a sample goes right if its feature exceeds the threshold.
    A node that does not split has an infinite threshold. ``leaves`` holds the last level's log odds.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1. Traversal is vectorised over samples and trees at each level."""
        trees = np.arange(len(self.features))
        n_internal = self.features.shape[1]
        margins = []
        for chunk in np.array_split(samples, len(samples) // _ROWS_PER_CHUNK + 1):
            nodes = np.zeros((len(chunk), len(trees)), np.int64)
            for _ in range(n_internal.bit_length()):
                values = np.take_along_axis(chunk, self.features[trees, nodes], axis=1)
                nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
            margins.append(self.leaves[trees, nodes - n_internal].sum(axis=1))
        return _sigmoid(self.bias + np.concatenate(margins))


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. ``penalty`` is the L2 leaf regularisation; ``min_leaf_rows`` the minimum leaf size."""

    n_trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    penalty: float = 5.0
    min_leaf_rows: int = 3

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to 0/1 labels by minimising log loss. With no samples, every predicted probability is 0.5."""
        edges = np.array([_bin_edges(feature) for feature in samples.T])
        bins = np.array(
            [
                np.searchsorted(feature_edges, feature)
                for feature_edges, feature in zip(edges, samples.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(labels), bias), []
        for _ in range(self.n_trees):
            probs = _sigmoid(margins)
            features, split_bins, leaves, leaf_indices = self._grow(
                bins, labels - probs, probs * (1 - probs)
            )
            margins += leaves[leaf_indices]
            trees.append((features, edges[features, split_bins], leaves))
        return Forest(bias, *map(np.array, zip(*trees)))

    def _grow(
        self, bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree. Return each node's feature and last left bin, the leaf values, and each sample's leaf."""
        nodes, features, split_bins = np.zeros(bins.shape[1], np.int64), [], []
        for level in range(self.depth):
            gains = np.stack(
                [
                    self._gains(
                        nodes * _BINS + bin_ids, 1 << level, residuals, hessians
                    )
                    for bin_ids in bins
                ],
                1,
            )
            gains = gains.reshape(1 << level, -1)
            feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
            features.append(feature)
            split_bins.append(np.where(gains.max(axis=1) > 0, split_bin, _BINS - 1))
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(nodes))] > split_bins[-1][nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, 1 << self.depth)
            for weights in (residuals, hessians)
        )
        leaves = self.learning_rate * residual_sum / (hessian_sum + self.penalty)
        return np.concatenate(features), np.concatenate(split_bins), leaves, nodes

    def _gains(
        self,
        node_bins: np.ndarray,
        n_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Compute the gain of splitting each node after each bin, using one feature's histograms."""
        histograms = [
            np.bincount(node_bins, weights, n_nodes * _BINS)
            for weights in (residuals, hessians, None)
        ]
        left = np.reshape(histograms, (3, n_nodes, _BINS)).cumsum(axis=2)
        parent = left[:, :, -1:]
        right = parent - left
        left_score, right_score, baseline = (
            sums[0] ** 2 / (sums[1] + self.penalty) for sums in (left, right, parent)
        )
        return np.where(
            np.minimum(left[2], right[2]) >= self.min_leaf_rows,
            left_score + right_score - baseline,
            0,
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between a quantile and the next larger value; unused bins get infinity."""
    distinct = np.unique(values)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= _BINS:
        quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
        edges = np.unique(edges.take(np.searchsorted(distinct, quantiles), mode="clip"))
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
