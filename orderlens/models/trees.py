"""Binary decision trees stored as flat arrays, built and traversed one level at a time."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np

TREES_SCHEMA = "roots array<int>, feature array<int>, threshold array<double>, left array<int>, value array<double>, depth int"

# Takes one level's point indices, the node index of each point (sorted ascending) and the depth. Returns
# each node's feature, threshold and value. An infinite threshold marks a leaf.
SplitRule = Callable[
    [np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]
]


class Trees(NamedTuple):
    """The node arrays of a tree ensemble.

    A point moves to node ``left``, or to ``left + 1`` if its ``feature`` value exceeds ``threshold``.
    Leaves reference themselves, so every point is at a leaf after ``depth`` steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Trees":
        """Deserialise an ensemble from a row that matches ``TREES_SCHEMA``."""
        return cls(
            *(np.asarray(record[name]) for name in cls._fields[:-1]),
            int(record["depth"])
        )

    def walk(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the node indices at each level, starting with the roots, with shape (points, trees)."""
        node_idx = np.tile(self.roots, (len(points), 1))
        row_offsets = np.arange(0, points.size, points.shape[1])[:, None]
        yield node_idx
        for _ in range(self.depth):
            feature_values = points.take(row_offsets + self.feature.take(node_idx))
            node_idx = self.left.take(node_idx) + (
                feature_values > self.threshold.take(node_idx)
            )
            yield node_idx

    def leaf_values(self, points: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each point reaches in each tree, with shape (points, trees)."""
        *_, leaves = self.walk(points)
        return self.value.take(leaves)

    def tabulated(self, feature_count: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a lookup-table version of :meth:`leaf_values` that is faster for many low-dimensional points.

        A tree's thresholds partition the feature space into a grid, and its output is constant within each cell.
        A point's rank among all thresholds of each feature therefore identifies its cell in every tree at once.
        """
        bin_edges, grids = zip(
            *(self._grid(root, feature_count) for root in self.roots)
        )
        values = np.concatenate([grid.ravel() for grid in grids])
        grid_starts = np.cumsum(
            [0, *(grid.size for grid in grids[:-1])], dtype=np.int32
        )
        merged_edges, offsets = [], []
        for axis, axis_edges in enumerate(zip(*bin_edges)):
            merged_edges.append(np.unique(np.concatenate(axis_edges)))
            bin_indices = np.column_stack(
                [
                    np.searchsorted(tree_edges, merged_edges[axis])
                    for tree_edges in axis_edges
                ]
            )
            offsets.append(
                (
                    bin_indices * [math.prod(grid.shape[axis + 1 :]) for grid in grids]
                ).astype(np.int32)
            )

        def look_up_leaf_values(points: np.ndarray) -> np.ndarray:
            ranks = map(np.searchsorted, merged_edges, points.T)
            return values.take(
                sum(
                    (offset.take(rank, axis=0) for offset, rank in zip(offsets, ranks)),
                    grid_starts,
                )
            )

        return look_up_leaf_values

    def _grid(
        self, root: int, feature_count: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Convert one tree to a grid, returning the upper bin edges of each feature and the value of each cell."""
        axis_masks = np.eye(feature_count, dtype=bool)
        unbounded = np.full(feature_count, np.inf)
        leaves = []
        stack = [(root, -unbounded, unbounded)]
        while stack:
            node, low, high = stack.pop()
            axis_mask = axis_masks[self.feature[node]]
            threshold = self.threshold[node]
            left = self.left[node]
            if left == node:
                leaves.append((self.value[node], low, high))
            else:
                stack.append((left, low, np.where(axis_mask, threshold, high)))
                stack.append((left + 1, np.where(axis_mask, threshold, low), high))
        values, lows, highs = map(np.array, zip(*leaves))
        bin_edges = [np.unique(bounds) for bounds in highs.T]
        grid = np.empty([len(edges) for edges in bin_edges])
        axis_slices = (
            map(slice, *edges.searchsorted([low, high], "right"))
            for edges, low, high in zip(bin_edges, lows.T, highs.T)
        )
        for value, leaf_region in zip(values, zip(*axis_slices)):
            grid[leaf_region] = value
        return bin_edges, grid


def grow_trees(points: np.ndarray, samples: np.ndarray, split_rule: SplitRule) -> Trees:
    """Grow one tree per row of ``samples``, where each row holds the indices of that tree's training points."""
    tree_count, sample_size = samples.shape
    point_idx = samples.ravel()
    node_idx = np.repeat(np.arange(tree_count), sample_size)
    levels, level_offset = [], 0
    while len(point_idx):
        feature, threshold, value = split_rule(point_idx, node_idx, len(levels))
        is_split = np.isfinite(threshold)
        first_child = 2 * (np.cumsum(is_split) - 1)
        left = level_offset + np.where(
            is_split, len(is_split) + first_child, np.arange(len(is_split))
        )
        levels.append((feature, threshold, left, value))
        level_offset += len(is_split)

        point_idx = point_idx[is_split[node_idx]]
        node_idx = node_idx[is_split[node_idx]]
        node_idx = first_child[node_idx] + (
            points[point_idx, feature[node_idx]] > threshold[node_idx]
        )
        sort_order = np.argsort(node_idx, kind="stable")
        point_idx = point_idx[sort_order]
        node_idx = node_idx[sort_order]
    return Trees(
        np.arange(tree_count), *map(np.concatenate, zip(*levels)), depth=len(levels) - 1
    )


def concat_trees(ensembles: Sequence[Trees]) -> Trees:
    """Concatenate several tree ensembles into one."""
    offsets = np.cumsum([0, *(len(trees.value) for trees in ensembles)])
    reindexed = [
        trees._replace(roots=trees.roots + offset, left=trees.left + offset)
        for trees, offset in zip(ensembles, offsets)
    ]
    *arrays, depths = zip(*reindexed)
    return Trees(*map(np.concatenate, arrays), depth=max(depths))
