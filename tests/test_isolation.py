from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlens.operators import isolation
from orderlens.plans.anomalies import queries
from orderlens.plans.streams.queries import stream_isolation_scoring
from orderlens.settings import AnomalySettings
from tests import brute_force
from tests.support import assert_same_rows, run_sql_definition


def items(spark, amounts, group="a"):
    rows = [
        (group, price, freight, price + (freight or 0)) for price, freight in amounts
    ]
    return spark.createDataFrame(
        rows, "group string, price double, freight_value double, revenue double"
    )


def assert_scores_match_brute_force(rows, trees=300):
    points = np.array(
        [
            (row.price, row.freight_value or 0, row.price + (row.freight_value or 0))
            for row in rows
        ]
    )
    scores = np.array([row.isolation_score for row in rows])
    abs_errors = np.abs(scores - brute_force.isolation_scores(points, trees))
    assert abs_errors.max() < 0.08 and abs_errors.mean() < 0.03
    assert len({(*point, score) for point, score in zip(points, scores)}) == len(
        set(map(tuple, points))
    )
    assert [row.iso_anomaly for row in rows] == (
        scores > np.quantile(scores, 0.99)
    ).tolist()


@pytest.fixture(scope="module")
def planted():
    """Return (price, freight) pairs: inliers plus five injected outliers with a typical price but extreme freight."""
    inliers = (
        np.random.default_rng(0).normal([100, 15], [10, 2], (2000, 2)).round(2).tolist()
    )
    return [*inliers, (100.0, None), *((100.0, 1000.0 + offset) for offset in range(5))]


@pytest.fixture(scope="module")
def sample_scores(spark, sample_shop):
    return queries.isolation_scores(spark, sample_shop).collect()


def test_scores_match_brute_force_for_all_sold_items(sample_shop, sample_scores):
    expected_keys = Counter(
        (row.order_id, row.order_item_id)
        for row in run_sql_definition(sample_shop, "fact_orders")
    )
    assert Counter(row[:2] for row in sample_scores) == expected_keys
    assert all(row.iso_score == (-1 if row.iso_anomaly else 1) for row in sample_scores)
    assert_scores_match_brute_force(sample_scores)


def test_injected_outliers_are_flagged_regardless_of_partitioning(spark, planted):
    scored = isolation.isolation_scores(items(spark, planted).coalesce(1)).collect()
    flagged = [row for row in scored if row.iso_anomaly]
    assert (
        sum((row.freight_value or 0) >= 1000 for row in flagged) == 5
        and len(flagged) <= 21
    )
    assert_same_rows(
        isolation.isolation_scores(items(spark, planted[::-1]).repartition(7)),
        scored,
        tolerance=0,
    )


def test_sampling_weights_duplicate_rows_by_frequency(spark):
    amounts = (
        np.random.default_rng(1).lognormal([4, 2], 0.7, (40_000, 2)).round(2).tolist()
        + [(400.0, 3.0)] * 20_000
    )
    assert_scores_match_brute_force(
        isolation.isolation_scores(items(spark, amounts)).collect(), trees=200
    )


@pytest.mark.parametrize("copies", [0, 1, 300])
def test_identical_rows_score_one_half(spark, copies):
    scored_df = isolation.isolation_scores(items(spark, [(9.9, 1.0)] * copies))
    assert_same_rows(
        scored_df.select("isolation_score", "iso_anomaly"),
        [(0.5, False)] * copies,
        tolerance=0,
    )


def test_scores_by_state_use_separate_forest_per_state(spark, any_shop):
    by_state = defaultdict(list)
    for row in queries.isolation_scores_by_state(spark, any_shop).collect():
        by_state[row.customer_state].append(row)
    counts = Counter(
        row.customer_state
        for row in run_sql_definition(any_shop, "fact_orders")
        if row.customer_state
    )
    assert {state: len(rows) for state, rows in by_state.items()} == counts
    for rows in by_state.values():
        assert_scores_match_brute_force(rows, trees=150)


def test_group_scores_are_independent_of_sharding_and_other_groups(
    spark, planted, monkeypatch
):
    baseline_df = isolation.isolation_scores(items(spark, planted))
    monkeypatch.setattr(isolation, "ROWS_PER_SHARD", 300)
    mixed_df = (
        items(spark, planted)
        .union(items(spark, planted[:9], "b"))
        .union(items(spark, planted[:9], None))
    )
    scored_df = isolation.isolation_scores_by_group(mixed_df, ["group"])
    assert scored_df.count() == len(planted) + 9
    assert_same_rows(
        scored_df.filter(col("group") == "a").select(baseline_df.columns),
        baseline_df.collect(),
        tolerance=0,
    )


def test_approx_threshold_is_within_rank_error(spark, sample_shop, sample_scores):
    rows = queries.approx_isolation_cut(spark, sample_shop).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*row[:2], row.isolation_score) for row in sample_scores
    )
    (threshold,) = {row.score_cut for row in rows}
    assert brute_force.within_rank_error(
        threshold, (row.isolation_score for row in rows), 0.99
    )
    assert all(row.iso_anomaly == (row.isolation_score > threshold) for row in rows)


def test_approx_threshold_is_within_rank_error_when_forest_is_fit_on_sample(
    spark, large_shop
):
    rows = queries.approx_isolation_cut(spark, large_shop).collect()
    assert brute_force.within_rank_error(
        rows[0].score_cut, (row.isolation_score for row in rows), 0.99
    )


def test_pre_shuffle_sampling_weights_duplicates_and_is_independent_of_partitioning(
    spark,
):
    amounts = (
        np.random.default_rng(1).lognormal([4, 2], 0.7, (40_000, 2)).round(2).tolist()
        + [(400.0, 3.0)] * 20_000
    )
    single_partition_df, multi_partition_df = (
        isolation.isolation_scores_with_approx_threshold(
            items(spark, amounts).repartition(n)
        )
        for n in (1, 5)
    )
    rows = single_partition_df.collect()
    points = np.array([row[1:4] for row in rows])
    abs_errors = np.abs(
        [row.isolation_score for row in rows]
        - brute_force.isolation_scores(points, 200)
    )
    assert abs_errors.max() < 0.08 and abs_errors.mean() < 0.03
    assert sorted(row[:5] for row in multi_partition_df.collect()) == sorted(
        row[:5] for row in rows
    )


@pytest.mark.parametrize("trees", [1, 100])
def test_sample_pool_is_large_enough_for_all_trees(spark, trees):
    df = spark.range(200_000).selectExpr(
        "id / 100 AS price", "1D AS freight_value", "id / 100 + 1 AS revenue"
    )
    points = isolation.build_weighted_points(df, AnomalySettings().features).withColumn(
        "group_weight", lit(200_000)
    )
    for seed in range(3):
        pool = isolation._sample_points(points, AnomalySettings(trees=trees, seed=seed))
        assert 256 * trees <= pool.agg(F.sum("copies")).first()[0] < 300 * trees + 400


def test_streaming_scores_from_saved_forest_match_batch(
    spark, sample_shop, sample_scores
):
    streamed_df = stream_isolation_scoring(spark, sample_shop).drop("score_cut")
    assert_same_rows(
        streamed_df, [(*row[:5], row.iso_anomaly) for row in sample_scores], tolerance=0
    )


def test_feature_contributions_reconstruct_score_of_each_flagged_item(
    spark, sample_shop, sample_scores
):
    explained = queries.explain_anomalies(spark, sample_shop).collect()
    assert Counter(row[:2] for row in explained) == Counter(
        row[:2] for row in sample_scores if row.iso_anomaly
    )
    for row in explained:
        contributions = {
            name: row[f"{name}_contribution"] for name in AnomalySettings().features
        }
        assert 0.5 * 2 ** sum(contributions.values()) == pytest.approx(
            row.isolation_score
        )
        assert row.main_cause == max(contributions, key=contributions.get)


def test_main_cause_identifies_anomalous_feature(spark):
    inliers = (
        np.random.default_rng(0)
        .uniform([0, 14], [1000, 16], (500, 2))
        .round(2)
        .tolist()
    )
    explained_df = isolation.explain_flags(items(spark, [*inliers, (500.0, 90.0)]))
    assert (
        explained_df.filter(col("freight_value") == 90).first().main_cause
        == "freight_value"
    )
