"""Gini impurity splits on binned features, vectorised across all nodes of a tree level.

``counts`` has one row per point and one column per tier. Node IDs are contiguous and start at 0.
"""

from collections.abc import Iterable

import numpy as np


def find_best_splits(
    features: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return each node's best split axis, last left bin and gain, given (node IDs, bins, counts) for each axis.

    Ties are broken by the lowest axis, then the lowest bin.
    """
    last_bins, gains = map(
        np.array,
        zip(*(_find_best_thresholds(*feature) for feature in features), strict=True),
    )
    best_axes = gains.argmax(axis=0)
    node_ids = np.arange(gains.shape[1])
    return best_axes, last_bins[best_axes, node_ids], gains[best_axes, node_ids]


def grow(
    points: np.ndarray, counts: np.ndarray, max_depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree until no split has positive gain or ``max_depth`` is reached.

    Return each node's split axis, last left bin, left child (0 for a leaf) and majority class index.
    """
    node_ids, levels, num_nodes = np.zeros(len(points), dtype=np.int64), [], 1
    while len(points):
        axis, last_bin, gain = find_best_splits(
            (node_ids, bins, counts) for bins in points.T
        )
        is_split = (gain > 0) & (len(levels) < max_depth)
        left_child = 2 * (is_split.cumsum() - is_split)
        levels.append(
            (
                axis,
                last_bin,
                np.where(is_split, num_nodes + left_child, 0),
                _sum_by(node_ids, counts).argmax(axis=1),
            )
        )
        num_nodes += 2 * is_split.sum()
        points, counts, node_ids = (
            values[is_split[node_ids]] for values in (points, counts, node_ids)
        )
        node_ids = left_child[node_ids] + (
            points[np.arange(len(points)), axis[node_ids]] > last_bin[node_ids]
        )
    return tuple(map(np.concatenate, zip(*levels, strict=True)))


def _find_best_thresholds(
    node_ids: np.ndarray, bins: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_bins = bins.max() + 1
    cell_keys, cell_indices = np.unique(node_ids * num_bins + bins, return_inverse=True)
    cell_nodes = cell_keys // num_bins
    histogram = _sum_by(cell_indices, counts)
    node_totals = _sum_by(cell_nodes, histogram)
    left_counts = (
        histogram.cumsum(axis=0)
        - (node_totals.cumsum(axis=0) - node_totals)[cell_nodes]
    )
    gain = _impurity(node_totals)[cell_nodes]
    node_weight = node_totals.sum(axis=1)[cell_nodes]
    for child_counts in (left_counts, node_totals[cell_nodes] - left_counts):
        gain -= child_counts.sum(axis=1) / node_weight * _impurity(child_counts)
    best_cells = np.lexsort((-gain, cell_nodes))[
        np.flatnonzero(np.diff(cell_nodes, prepend=-1))
    ]
    return cell_keys[best_cells] % num_bins, gain[best_cells]


def _impurity(counts: np.ndarray) -> np.ndarray:
    impurity = np.ones(len(counts))
    for proportion in counts.T / np.maximum(counts.sum(axis=1), 1):
        impurity -= proportion * proportion
    return impurity


def _sum_by(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, class_counts) for class_counts in counts.T]
    )
