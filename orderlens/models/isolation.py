"""Isolation trees, based on Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008)."""

from collections.abc import Callable

import numpy as np

from orderlens.models.trees import Trees, grow_trees

EULER_GAMMA = 0.5772156649

# Traversal batch size, small enough that a batch's nodes across all trees fit in the CPU cache.
_POINTS_PER_BATCH = 256

# A lookup table gives the same path lengths as traversal, but is slow to build and grows quickly with the feature count.
_MIN_POINTS_FOR_LOOKUP_TABLE = 15_000
_MAX_LOOKUP_TABLE_FEATURES = 3


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` points."""
    n = np.maximum(size, 3)
    return np.where(
        size > 2, 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n, size - 1
    )


def fit_isolation_trees(
    pool: np.ndarray,
    tree_count: int,
    sample_size: int,
    seed: int,
    population_size: int | None = None,
) -> Trees:
    """Fit each tree on its own subsample, drawn without replacement from ``population_size`` rows.

    ``pool`` is a uniform sample of those rows (by default all of them), in any order. Each tree samples row
    indices, and each distinct index is mapped to its own pool row. If the pool is as large as all subsamples
    combined, the subsamples therefore overlap exactly as they would if drawn from the full table.

    A node's value is the expected path length of a point in that node, normalised by the root's.
    """
    rng = np.random.default_rng(seed)
    pool = pool[np.lexsort(pool.T)]
    population_size = population_size or len(pool)
    sample_size = min(sample_size, population_size)
    max_depth = (sample_size - 1).bit_length()

    def split_at_random(
        point_idx: np.ndarray, node_idx: np.ndarray, depth: int
    ) -> tuple:
        size = np.bincount(node_idx)
        starts = np.cumsum(size) - size
        nodes = np.arange(len(size))
        low = np.minimum.reduceat(pool[point_idx], starts)
        high = np.maximum.reduceat(pool[point_idx], starts)
        feature = (rng.random(low.shape) + (low < high)).argmax(axis=1)
        low = low[nodes, feature]
        high = high[nodes, feature]
        threshold = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
        path_length = (
            (depth + average_path_length(size)) / average_path_length(sample_size)
            if depth
            else np.ones(len(size))
        )
        return (
            feature,
            np.where((low < high) & (depth < max_depth), threshold, np.inf),
            path_length,
        )

    subsamples = [
        rng.choice(population_size, sample_size, replace=False)
        for _ in range(tree_count)
    ]
    unique_rows, inverse = np.unique(np.concatenate(subsamples), return_inverse=True)
    pool_indices = np.resize(rng.permutation(len(pool)), len(unique_rows))
    return grow_trees(
        pool, pool_indices[inverse].reshape(tree_count, sample_size), split_at_random
    )


def make_path_length_scorer(trees: Trees) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes each point's normalised mean path length.

    A typical point has a path length of 1. The anomaly score is ``2 ** -path_length``.
    """
    lookup_table, points_seen = None, 0

    def compute_path_lengths(points: np.ndarray) -> np.ndarray:
        nonlocal lookup_table, points_seen
        points_seen += len(points)
        if (
            lookup_table is None
            and points_seen >= _MIN_POINTS_FOR_LOOKUP_TABLE
            and points.shape[1] <= _MAX_LOOKUP_TABLE_FEATURES
        ):
            lookup_table = trees.tabulated(points.shape[1])
        return np.concatenate(
            [
                (lookup_table or trees.leaf_values)(batch).mean(axis=1)
                for batch in _split_into_batches(points)
            ]
        )

    return compute_path_lengths


def compute_feature_contributions(trees: Trees, points: np.ndarray) -> np.ndarray:
    """Return how much the splits on each feature shorten each point's path, with shape (points, features).

    A split contributes the decrease in expected path length from its node to the child the point moves to,
    so a point's contributions sum to one minus its normalised path length.
    """

    def sum_contributions(batch: np.ndarray) -> np.ndarray:
        decision_paths = np.stack(list(trees.walk(batch)), axis=2)
        decrease = -np.diff(trees.value[decision_paths], axis=2)
        feature = trees.feature[decision_paths[:, :, :-1]]
        return np.column_stack(
            [
                (decrease * (feature == f)).sum(axis=(1, 2))
                for f in range(batch.shape[1])
            ]
        )

    return np.concatenate(
        [sum_contributions(batch) for batch in _split_into_batches(points)]
    ) / len(trees.roots)


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
