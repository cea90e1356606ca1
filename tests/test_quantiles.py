import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import fences, quantiles
from orderlens.plans.prices import queries
from tests.brute_force import within_rank_error
from tests.support import assert_same_rows, run_sql_definition

PROBABILITIES = {
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "p999": 0.999,
    "highest": 1.0,
}


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the per-task limit so that a few dozen values trigger the same pruning as billions would."""
    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", 12)


def expected(values):
    return len(values), *np.quantile(values, list(PROBABILITIES.values())).tolist()


def test_exact_quantiles_interpolate_and_ignore_null_and_nan(spark):
    df = spark.createDataFrame(
        [(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double"
    )
    assert tuple(quantiles.exact_quantiles(df, "x", {"q3": 0.75}).first()) == (4, 4.75)


def test_pruning_preserves_exact_quantiles_for_edge_case_groups(spark, tiny_tasks):
    rng = random.Random(3)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)]
        + [0.0, -0.0, 5e-324],
        "neighbouring doubles": [1 + rng.randrange(500) * 2**-52 for _ in range(400)],
        "one hot value": [7.0] * 500 + [rng.uniform(0, 14) for _ in range(100)],
        "single": [-3.0],
        None: [rng.gauss(0, 1) for _ in range(200)],
    }
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    result = quantiles.exact_quantiles(df, "x", PROBABILITIES, ["key"]).collect()
    assert len(result) == len(groups)
    for key, *actual in result:
        tolerance = 3e-16 if key == "neighbouring doubles" else 1e-12
        assert actual == pytest.approx(expected(groups[key]), rel=tolerance, abs=0)


def test_pruning_reduces_input_size_of_final_task(spark, monkeypatch):
    row_counts = []
    original = quantiles.fits_in_tasks
    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", 5000)
    monkeypatch.setattr(
        quantiles,
        "fits_in_tasks",
        lambda df, keys: row_counts.append(df.count()) or original(df, keys),
    )
    input_df = spark.range(200_001).selectExpr("0.5D + id / 1e9 AS x")
    assert (
        quantiles.exact_quantiles(input_df, "x", {"median": 0.5}).first()["median"]
        == 0.5 + 100_000 / 1e9
    )
    assert row_counts[0] == 200_001 and row_counts[-1] < 20_000


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.floats(-1e9, 1e9), st.integers(1, 20)), min_size=15, max_size=60
    )
)
def test_weights_are_equivalent_to_repeated_rows(spark, tiny_tasks, weighted_values):
    df = spark.createDataFrame(weighted_values, "x double, copies long")
    result = quantiles.exact_quantiles(df, "x", PROBABILITIES, weight="copies")
    assert_same_rows(
        result,
        [expected([x for x, weight in weighted_values for _ in range(weight)])],
        1e-6,
    )


def test_cumulative_quantiles_include_current_and_prior_months(spark, tiny_tasks):
    rng = random.Random(5)
    months = ["0001-01", "2023-12", "2024-01", "2024-05"]
    values = [
        (month, rng.gauss(40 * i, 30))
        for i, month in enumerate(months)
        for _ in range(60)
    ]
    counts_df = quantiles.value_counts(
        spark.createDataFrame(values, "month string, x double"), "x", ["month"]
    )
    expected_rows = [
        (end, *expected([x for month, x in values if month <= end])) for end in months
    ]
    assert_same_rows(
        quantiles.cumulative_quantiles(counts_df, PROBABILITIES, "month"), expected_rows
    )


def test_boundary_and_missing_values_are_not_flagged(spark):
    prices = [
        10.0,
        20.0,
        30.0,
        40.0,
        50.0,
        60.0,
        70.0,
        250.0,
        251.0,
        None,
        float("nan"),
    ]
    df = spark.createDataFrame([(price,) for price in prices], "price double")
    flags = [
        row[0] for row in df.select(fences.fit_fences(df).outside("price")).collect()
    ]
    assert flags == [price == 251.0 for price in prices]


def test_constant_column_has_no_outliers(spark):
    df = spark.range(50).selectExpr("19.9D AS price")
    assert fences.find_outliers(df, "price", fences.fit_fences(df)).isEmpty()


def test_distributed_iterative_fences_match_in_task_fit(spark, monkeypatch):
    values = {
        "tail": [2.0**power for power in range(30)],
        "even": list(map(float, range(20))),
        "one": [5.0],
    }
    df = spark.createDataFrame(
        [(key, x) for key in values for x in values[key]], "key string, x double"
    )
    in_task_fences = fences.fit_fences_iteratively(df, "x", ["key"]).collect()
    assert max(row.rounds for row in in_task_fences) > 3
    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", 22)
    assert_same_rows(fences.fit_fences_iteratively(df, "x", ["key"]), in_task_fences)


def test_approx_quantiles_are_within_rank_error(spark, any_shop):
    groups = {}
    for row in run_sql_definition(any_shop, "fact_orders"):
        groups.setdefault(("all", None), []).append(row.price)
        if row.product_category_name_english is not None:
            groups.setdefault(
                ("category", row.product_category_name_english), []
            ).append(row.price)
    estimates = queries.approx_price_quantiles(spark, any_shop).collect()
    assert {row[:3] for row in estimates} == {
        (*group, p) for group in groups for p in (0.25, 0.75, 0.999)
    }
    for scope, category, p, item_count, price in estimates:
        assert item_count == len(groups[scope, category])
        assert within_rank_error(price, groups[scope, category], p)


def test_sketches_merged_across_multiple_tasks_are_within_rank_error(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "SKETCHES_PER_TASK", 2)
    size = 1_000_003
    probabilities = {"low": 0.25, "high": 0.999}
    df = spark.range(0, size, 1, 10).selectExpr(f"double(id * 7919 % {size}) AS x")
    result = quantiles.approx_quantiles(df, "x", probabilities).first()
    assert result.value_count == size
    assert all(
        abs(result[name] - p * size) <= size / 10_000
        for name, p in probabilities.items()
    )


def test_approx_anomaly_flags_are_consistent_with_estimated_quantiles(spark, any_shop):
    prices = [row.price for row in run_sql_definition(any_shop, "fact_orders")]
    rows = queries.approx_price_anomalies(spark, any_shop).collect()
    assert sorted(row.price for row in rows) == sorted(prices)
    distinct_estimates = {(row.q1, row.q3, row.p999) for row in rows}
    assert len(distinct_estimates) == min(len(rows), 1)
    for estimates in distinct_estimates:
        assert all(
            within_rank_error(estimate, prices, p)
            for estimate, p in zip(estimates, (0.25, 0.75, 0.999))
        )
    for row in rows:
        assert row.price_outlier == (row.price > row.p999)
        assert row.iqr_price_flag == (
            max(row.q1 - row.price, row.price - row.q3) > 4.5 * (row.q3 - row.q1) + 1e-6
        )
