"""Median-split k-d tree (Friedman et al., 1977) for assigning points to tiles and searching within a tile."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LEAF_SIZE = 96


class Tiling(NamedTuple):
    """An array-backed k-d tree whose leaves are tiles.

    A node's children are ``child[node]`` and ``child[node] + 1``; leaves have ``child[node] == 0``.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, max_size: int, min_size: int) -> "Tiling":
        """Build a tree that partitions ``points`` into tiles of ``min_size`` to about ``max_size`` points."""
        nodes, splits = [points], []
        while len(splits) < len(nodes):
            node_points, nodes[len(splits)] = nodes[len(splits)], None
            split = (
                _choose_split(node_points, min_size)
                if len(node_points) > max(max_size, 2 * min_size)
                else None
            )
            splits.append((*split, len(nodes)) if split else (0, 0.0, 0))
            if split:
                is_right = node_points[:, split[0]] > split[1]
                nodes += [node_points[~is_right], node_points[is_right]]
        return cls(*map(np.array, zip(*splits, strict=True)))

    def grafted(self, subtrees: Mapping[int, "Tiling"]) -> "Tiling":
        """Return a copy with the given tiles replaced by subtrees. All other tiles keep their IDs."""
        tree = Tiling(*map(np.copy, self))
        new_nodes = []
        n_nodes = len(self.child)
        for tile, subtree in sorted(subtrees.items()):
            subtree = subtree._replace(
                child=np.where(subtree.child > 0, subtree.child + n_nodes - 1, 0)
            )
            for tree_array, subtree_array in zip(tree, subtree, strict=True):
                tree_array[tile] = subtree_array[0]
            new_nodes.append([subtree_array[1:] for subtree_array in subtree])
            n_nodes += len(subtree.child) - 1
        return Tiling(*map(np.concatenate, zip(tree, *new_nodes, strict=True)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the tile containing each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(rows := np.flatnonzero(self.child[nodes])):
            parents = nodes[rows]
            nodes[rows] = self.child[parents] + (
                points[rows, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def others_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and IDs of the tiles that may intersect each point's search radius.

        Pairs are sorted by row and exclude the tile containing the point.
        """
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        pairs = [np.empty((2, 0), dtype=np.int64)]
        while len(rows):
            is_leaf = self.child[nodes] == 0
            pairs.append(np.stack([rows[is_leaf], nodes[is_leaf]]))
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]
            offset = points[rows, self.axis[nodes]] - self.cut[nodes]
            crosses_split = offset**2 <= squared_radii[rows]
            near = self.child[nodes] + (offset > 0)
            far = self.child[nodes] + (offset <= 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near, far[crosses_split]])
        rows, tiles = np.hstack(pairs)
        cross_tile_indices = np.flatnonzero(tiles != self.home(points)[rows])
        cross_tile_indices = cross_tile_indices[np.argsort(rows[cross_tile_indices])]
        return rows[cross_tile_indices], tiles[cross_tile_indices]


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if len(points) == 0:
        return np.empty((0, 0))
    array = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    return array.flatten().to_numpy().reshape(len(points), -1)


def find_k_nearest(
    points: np.ndarray, probes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and indices of each probe's k nearest points, breaking ties by lowest index."""
    k = min(k, len(points))
    tree = Tiling.of(points, _LEAF_SIZE, k)
    indices_by_tile = dict(_group_indices(tree.home(points)))
    distances = np.full((len(probes), k), np.inf)
    indices = np.full((len(probes), k), len(points))

    def update_neighbours(rows: np.ndarray, tiles: np.ndarray) -> None:
        for tile, pair_indices in _group_indices(tiles):
            probe_rows, candidates = rows[pair_indices], indices_by_tile[tile]
            sq_distances = sum(
                (a[:, None] - b) ** 2
                for a, b in zip(probes[probe_rows].T, points[candidates].T, strict=True)
            )
            merged_distances = np.hstack([distances[probe_rows], sq_distances])
            merged_indices = np.hstack(
                [indices[probe_rows], np.broadcast_to(candidates, sq_distances.shape)]
            )
            top_k = np.lexsort((merged_indices, merged_distances))[:, :k]
            distances[probe_rows] = np.take_along_axis(merged_distances, top_k, axis=1)
            indices[probe_rows] = np.take_along_axis(merged_indices, top_k, axis=1)

    update_neighbours(np.arange(len(probes)), tree.home(probes))
    update_neighbours(*tree.others_within(probes, distances[:, -1]))
    return distances, indices


def _choose_split(points: np.ndarray, min_size: int) -> tuple[int, float] | None:
    """Return the axis with the widest trimmed range and a threshold between the distinct values nearest its median."""
    sorted_coords = np.sort(points, axis=0)
    for n_trimmed in (max(len(points) // 10, min_size - 1), min_size - 1):
        widths = sorted_coords[-1 - n_trimmed] - sorted_coords[n_trimmed]
        if widths.any():
            axis = int(widths.argmax())
            values = sorted_coords[n_trimmed : len(points) - n_trimmed, axis]
            gaps = np.flatnonzero(np.diff(values))
            split_index = gaps[np.abs(gaps + 1 - len(values) / 2).argmin()]
            midpoint = (values[split_index] + values[split_index + 1]) / 2
            return axis, (
                midpoint if midpoint < values[split_index + 1] else values[split_index]
            )
    return None


def _group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with the indices where it occurs."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]), strict=False)
