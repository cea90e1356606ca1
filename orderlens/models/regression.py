"""The three candidate regression models, each fitted to one time series of a few dozen months.

All three share the form ``intercept + dot(weights, features) + sum(tree outputs)``, which Spark
evaluates natively.
"""

import numpy as np

from orderlens.models.trees import TREES_SCHEMA, SplitRule, grow_trees, concat_trees
from orderlens.settings import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    LINEAR_REGRESSION,
    ForecastSettings,
)

FITTED_SCHEMA = f"intercept double, weights array<double>, trees struct<{TREES_SCHEMA}>"

# Relative differences below this are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12

# L2 regularisation of boosted leaf values, equivalent to adding this many zero-residual rows to each leaf.
_LEAF_PENALTY = 1.0


def fit_linear(x: np.ndarray, y: np.ndarray, settings: ForecastSettings) -> dict:
    """Fit ordinary least squares with an intercept, choosing the minimum-norm weights if the fit is not unique.

    Collinearity is detected on normalised columns, so that a small-scale feature such as the month number
    is not mistaken for rounding error next to revenues in the billions.
    """
    x_mean = x.mean(axis=0)
    scale = np.linalg.norm(x, axis=0)
    scale[scale == 0] = 1.0
    u, singular_values, vt = np.linalg.svd(
        (x - x_mean) / scale, full_matrices=len(x) < len(scale)
    )
    rank = np.count_nonzero(singular_values > _ROUNDING_TOLERANCE)
    weights = (
        (u[:, :rank].T @ (y - y.mean()) / singular_values[:rank]) @ vt[:rank] / scale
    )
    null_space = (vt[rank:] / scale).T
    weights -= null_space @ np.linalg.lstsq(null_space, weights, rcond=None)[0]
    return {"intercept": y.mean() - x_mean @ weights, "weights": weights}


def fit_forest(x: np.ndarray, y: np.ndarray, settings: ForecastSettings) -> dict:
    """Fit a random forest that averages fully grown trees on bootstrap samples, without feature subsampling."""
    rng = np.random.default_rng(settings.seed)
    bootstraps = rng.integers(len(y), size=(settings.trees, len(y)))
    trees = grow_trees(
        x,
        bootstraps,
        _make_squared_error_splitter(x, y - y.mean(), rng, max_depth=len(y)),
    )
    return {
        "intercept": y.mean(),
        "trees": trees._replace(value=trees.value / settings.trees)._asdict(),
    }


def fit_boosted(x: np.ndarray, y: np.ndarray, settings: ForecastSettings) -> dict:
    """Fit gradient-boosted trees: start from the mean, then add shallow residual fits scaled by the learning rate."""
    rng = np.random.default_rng(settings.seed)
    residual = y - y.mean()
    all_rows = np.arange(len(y))[None, :]
    boosted_trees = []
    for _ in range(settings.trees):
        split_rule = _make_squared_error_splitter(
            x, residual, rng, settings.boosting_depth, _LEAF_PENALTY
        )
        tree = grow_trees(x, all_rows, split_rule)
        boosted_trees.append(tree._replace(value=tree.value * settings.learning_rate))
        residual = residual - boosted_trees[-1].leaf_values(x)[:, 0]
    return {"intercept": y.mean(), "trees": concat_trees(boosted_trees)._asdict()}


FITTERS = {
    LINEAR_REGRESSION: fit_linear,
    RANDOM_FOREST: fit_forest,
    GRADIENT_BOOSTING: fit_boosted,
}


def _make_squared_error_splitter(
    x: np.ndarray,
    target: np.ndarray,
    rng: np.random.Generator,
    max_depth: int,
    penalty: float = 0.0,
) -> SplitRule:
    """Return a rule that splits each node at the midpoint of adjacent feature values that minimises squared error."""

    def find_best_splits(
        point_idx: np.ndarray, node_idx: np.ndarray, depth: int
    ) -> tuple:
        size = np.bincount(node_idx)
        total = np.bincount(node_idx, target[point_idx])
        value = total / (size + penalty)
        if depth == max_depth:
            return np.zeros_like(size), np.full(len(size), np.inf), value

        # Row f holds the point indices sorted by node, then by feature f. There is a candidate split after each entry.
        sorted_idx = point_idx[np.argsort(node_idx + 1j * x[point_idx].T)]
        lower = np.take_along_axis(x.T, sorted_idx, axis=1)
        upper = np.roll(lower, -1, axis=1)
        starts = np.cumsum(size) - size
        left_size = np.arange(1, len(node_idx) + 1) - starts[node_idx]
        left_total = (
            np.cumsum(target[sorted_idx], axis=1) - (np.cumsum(total) - total)[node_idx]
        )
        right_size = size[node_idx] - left_size
        right_total = total[node_idx] - left_total
        split_score = left_total**2 / (
            left_size + penalty
        ) + right_total**2 / np.maximum(right_size + penalty, 1)
        gain = np.where(
            (right_size > 0) & (lower < upper),
            split_score - (total * value * (1 + _ROUNDING_TOLERANCE))[node_idx],
            0,
        )

        # Features often tie on gain, so add jitter to break ties randomly instead of by feature order.
        gain *= 1 + 1e-9 * rng.random(gain.shape)
        best_idx = np.lexsort((-gain.max(axis=0), node_idx))[starts]
        feature = gain[:, best_idx].argmax(axis=0)
        lower = lower[feature, best_idx]
        upper = upper[feature, best_idx]
        midpoint = np.minimum((lower + upper) / 2, np.nextafter(upper, lower))
        return feature, np.where(gain[feature, best_idx] > 0, midpoint, np.inf), value

    return find_best_splits
