from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.models import isolation, regression
from orderlens.models.trees import Trees
from orderlens.settings import ForecastSettings
from tests import brute_force
from tests.brute_force import Month

SETTINGS = ForecastSettings()

# Use few distinct revenues, some of them multiples of one price, so that features are often collinear.
RECURRING_CENTS = st.sampled_from([1990, 1990, 3980, 5970, 12345, 99999])


def predictions(model: dict, x: np.ndarray) -> np.ndarray:
    if "weights" in model:
        return model["intercept"] + x @ model["weights"]
    return model["intercept"] + Trees(**model["trees"]).leaf_values(x).sum(axis=1)


def assert_exact_linear_fit(months: list[Month]) -> None:
    x = [brute_force.features(months, t) for t in range(3, len(months))]
    y = [month.revenue for month in months[3:]]
    predict_exact = brute_force.fit_least_squares(x[:-3], y[:-3])
    model = regression.fit_linear(
        np.array(x[:-3], dtype=float), np.array(y[:-3], dtype=float), SETTINGS
    )
    expected = [float(predict_exact(point)) for point in x]
    assert predictions(model, np.array(x, dtype=float)) == pytest.approx(
        expected, rel=1e-7, abs=1e-6
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.tuples(RECURRING_CENTS, st.integers(1, 3)), min_size=7, max_size=16))
def test_linear_fit_returns_minimum_norm_solution(cents_and_orders):
    assert_exact_linear_fit(
        [Month("", Fraction(cents, 100), orders) for cents, orders in cents_and_orders]
    )


@pytest.mark.parametrize("level", [10**2, 10**6, 10**9, 10**12])
@pytest.mark.parametrize("length", [7, 8, 10, 12, 40])
def test_linear_fit_matches_exact_solution_at_any_revenue_scale(level, length):
    rng = np.random.default_rng(length)
    growth = (1 + np.arange(length) / 20) * rng.uniform(0.8, 1.2, (2, length))
    assert_exact_linear_fit(
        [
            Month("", Fraction(int(100 * level * a), 100), int(level * b / 30))
            for a, b in growth.T
        ]
    )


@pytest.mark.parametrize("fit", regression.FITTERS.values())
def test_model_fit_on_single_sample_predicts_its_target(fit):
    model = fit(np.array([[3.0, 1.0, 2.0]]), np.array([19.9]), SETTINGS)
    assert predictions(model, np.array([[9.0, 5.0, 0.0]])).tolist() == [19.9]


def test_boosting_step_selects_best_split():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 9, (25, 4)).astype(float)
    y = rng.normal(size=25)
    residual = y - y.mean()

    def score_split(left_mask):
        return sum(
            residual[mask].sum() ** 2 / (mask.sum() + 1)
            for mask in (left_mask, ~left_mask)
        )

    best_split = max(
        (column <= value for column in x.T for value in column), key=score_split
    )
    expected = y.mean() + sum(
        0.3 * mask * residual[mask].sum() / (mask.sum() + 1)
        for mask in (best_split, ~best_split)
    )
    model = regression.fit_boosted(x, y, ForecastSettings(trees=1, boosting_depth=1))
    assert predictions(model, x) == pytest.approx(expected)


@pytest.mark.parametrize("fit", [regression.fit_forest, regression.fit_boosted])
def test_tree_models_fit_nonlinear_target_deterministically(fit):
    x = np.random.default_rng(4).uniform(-1, 1, (300, 3))
    y = np.abs(x[:, 0]) * 10 + (x[:, 1] > 0.2) * 5
    y_pred = predictions(fit(x[:200], y[:200], SETTINGS), x[200:])
    assert (
        np.abs(y_pred - y[200:]).mean() < 0.15 * np.abs(y[:200].mean() - y[200:]).mean()
    )
    assert np.array_equal(y_pred, predictions(fit(x[:200], y[:200], SETTINGS), x[200:]))


def test_forest_trees_are_fully_grown_and_boosted_trees_are_depth_limited():
    x = np.arange(200.0)[:, None]
    y = np.random.default_rng(6).normal(size=200)
    forest = regression.fit_forest(x, y, ForecastSettings(trees=1))
    assert np.isin(predictions(forest, x).round(9), y.round(9)).all()
    assert regression.fit_boosted(x, y, SETTINGS)["trees"]["depth"] == 6


@pytest.fixture(scope="module")
def points():
    amounts = np.random.default_rng(0).lognormal([4, 2], 0.8, (3000, 2)).round(1)
    return np.column_stack([amounts, amounts.sum(axis=1)])


def test_isolation_trees_are_independent_of_input_order(points):
    forward, backward = (
        isolation.fit_isolation_trees(pool, 20, 256, 42)
        for pool in (points, points[::-1])
    )
    assert forward.depth == 8
    assert all(map(np.array_equal, forward, backward))


@pytest.mark.parametrize("pool_size", [1, 2, 5, 3000])
def test_lookup_table_matches_tree_traversal_including_at_thresholds(points, pool_size):
    trees = isolation.fit_isolation_trees(points[:pool_size], 30, 256, 42)
    thresholds = trees.threshold[np.isfinite(trees.threshold)]
    test_points = np.vstack(
        [points, -points, np.repeat(thresholds[:, None], 3, axis=1)]
    )
    assert np.array_equal(
        trees.tabulated(3)(test_points), trees.leaf_values(test_points)
    )


def test_path_length_is_independent_of_batching(points):
    trees = isolation.fit_isolation_trees(points, 100, 256, 42)
    batched = isolation.make_path_length_scorer(trees)(np.tile(points, (5, 1)))
    assert [
        isolation.make_path_length_scorer(trees)(points[[i]])[0] for i in range(20)
    ] == batched[:20].tolist()


def test_feature_contributions_sum_to_path_length_reduction(points):
    trees = isolation.fit_isolation_trees(points, 100, 256, 42)
    assert isolation.compute_feature_contributions(trees, points).sum(
        axis=1
    ) == pytest.approx(1 - isolation.make_path_length_scorer(trees)(points))


@pytest.mark.parametrize(
    ("population", "distinct"), [(30_000, 17_260), (10**12, 25_600)]
)
def test_subsample_overlap_matches_sampling_from_full_population(
    monkeypatch, population, distinct
):
    monkeypatch.setattr(isolation, "grow_trees", lambda pool, samples, split: samples)
    samples = isolation.fit_isolation_trees(
        np.zeros((30_000, 1)), 100, 256, 42, population
    )
    assert {len(set(sample)) for sample in samples} == {256}
    assert len(np.unique(samples)) == pytest.approx(distinct, rel=0.02)
