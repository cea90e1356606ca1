import math
from collections import defaultdict
from statistics import fmean, median

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size, transform, when

from orderlens.operators import backtests, forecasting, pooled, series
from orderlens.plans.forecasts import queries
from orderlens.settings import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    LINEAR_REGRESSION,
    MODELS,
    ForecastSettings,
)
from orderlens.sources.schemas import CATEGORY, STATE
from orderlens.sources.tables import read_tables
from tests.brute_force import features, forecast, build_monthly_series, fit_linear_model
from tests.support import assert_same_rows, run_sql_definition

# March is intentionally omitted to leave a gap in the series.
MONTH_NAMES = [f"2017-{month:02}" for month in range(1, 13) if month != 3]
RISING_REVENUES = [100.0 * step for step in range(1, 11)]


def make_monthly_df(spark, **revenues):
    rows = [
        (key, year_month, revenue, 10)
        for key in revenues
        for year_month, revenue in zip(MONTH_NAMES, revenues[key])
    ]
    return spark.createDataFrame(
        rows, "key string, year_month string, revenue double, order_count long"
    )


def expected_holdout_metrics(months):
    """Return the holdout MAE, RMSE, baseline MAE and percent improvement of the exact linear model."""
    model = fit_linear_model(months[:-3])
    holdout = range(len(months) - 3, len(months))
    errors = [float(months[t].revenue - model(features(months, t))) for t in holdout]
    baseline = sum(month.revenue for month in months[3:-3]) / len(months[3:-3])
    mae = fmean(map(abs, errors))
    baseline_mae = fmean(abs(months[t].revenue - baseline) for t in holdout)
    return (
        mae,
        math.sqrt(fmean(e * e for e in errors)),
        baseline_mae,
        100 * (baseline_mae - mae) / baseline_mae if baseline_mae else None,
    )


def expected_forecast_rows(months):
    months_by_type = {"actual": months[3:], "forecast": forecast(months, 3)}
    return [
        (month.name, float(month.revenue), row_type)
        for row_type in months_by_type
        for month in months_by_type[row_type]
    ]


@pytest.fixture(scope="module")
def fact(sample_shop):
    return run_sql_definition(sample_shop, "fenced_facts")


def test_drops_only_last_month_when_strictly_below_threshold(spark):
    monthly_df = make_monthly_df(
        spark,
        low=[*RISING_REVENUES, 50.0],
        at_limit=[*RISING_REVENUES, 100.0],
        early_dip=[1.0, *RISING_REVENUES],
    )
    readiness_df = series.series_readiness(monthly_df, ["key"]).select(
        "key", "last_dropped", "feature_rows"
    )
    assert_same_rows(
        readiness_df,
        [("low", True, 7), ("at_limit", False, 8), ("early_dip", False, 8)],
    )


def test_lag_features_skip_months_without_sales(spark):
    first_row = (
        series.lag_features(make_monthly_df(spark, only=RISING_REVENUES))
        .orderBy("t")
        .first()
    )
    assert tuple(first_row) == (
        "2017-05",
        400.0,
        10,
        3,
        300.0,
        200.0,
        100.0,
        200.0,
        False,
    )


def test_extrapolates_linear_trend_and_forecasts_dropped_month(spark):
    scores_df = backtests.score_models(
        series.collect_series(make_monthly_df(spark, only=[*RISING_REVENUES, 50.0]))
    )
    best_model_df = scores_df.filter(col("model_rank") == 1)
    assert_same_rows(
        best_model_df.select(*backtests.METRIC_COLUMNS),
        [(LINEAR_REGRESSION, 0.0, 0.0, 350.0, 100.0)],
    )
    forecast_df = forecasting.explode_forecast_steps(
        forecasting.refit_and_forecast(best_model_df)
    ).select("year_month", "revenue")
    assert_same_rows(
        forecast_df, [("2017-12", 1100.0), ("2018-01", 1200.0), ("2018-02", 1300.0)]
    )


def test_recursive_forecast_uses_clamped_revenue_and_truncated_counts(spark):
    monthly_df = make_monthly_df(spark, only=[300.0] * 8 + [200.0, 100.0])
    monthly_df = monthly_df.withColumn(
        "order_count", when(col("revenue") < 300, 11).otherwise(col("order_count"))
    )
    forecast_col = forecasting.forecast_months(
        col("months"), 3, lambda month: month["lag1"] - 80
    )
    assert_same_rows(
        forecasting.explode_forecast_steps(
            series.collect_series(monthly_df).withColumn("future", forecast_col)
        ),
        [
            (1, "2017-12", 10, 100.0, 200.0, 300.0, 200.0, 10, 20.0),
            (2, "2018-01", 11, 20.0, 100.0, 200.0, 320 / 3, 10, 0.0),
            (3, "2018-02", 12, 0.0, 20.0, 100.0, 40.0, 10, 0.0),
        ],
    )


def test_ties_favor_simpler_model_and_short_series_are_excluded(spark):
    monthly_df = make_monthly_df(
        spark,
        flat=[20.0] * 11,
        one_training_row=RISING_REVENUES[:7],
        too_short=RISING_REVENUES[:6],
    )
    scores_df = backtests.score_models(
        series.collect_series(monthly_df, ["key"]), ["key"]
    )
    expected = [
        (key, model, rank, improvement)
        for key, improvement in [("flat", None), ("one_training_row", 0.0)]
        for rank, model in enumerate(MODELS, 1)
    ]
    assert_same_rows(
        scores_df.select("key", "model", "model_rank", "pct_improvement"), expected
    )


@pytest.mark.parametrize("model", MODELS)
def test_holdout_does_not_leak_into_training(spark, model):
    train_revenues = [100.0, 340.0, 220.0, 410.0, 380.0, 590.0, 470.0, 720.0]
    monthly_df = make_monthly_df(
        spark,
        calm=[*train_revenues, 600.0, 700.0, 800.0],
        wild=[*train_revenues, 9e6, 5.0, 4e5],
    )
    backtest_df = backtests.backtest(
        series.collect_series(monthly_df, ["key"]), model, ["key"]
    )
    assert (
        backtest_df.filter(~col("is_holdout"))
        .select("year_month", "predicted", "baseline")
        .distinct()
        .count()
        == 5
    )


def test_excluded_feature_does_not_affect_predictions(spark):
    monthly_df = make_monthly_df(
        spark, a=[r * r for r in RISING_REVENUES], b=[r * r for r in RISING_REVENUES]
    )
    leaky_feature = when(col("key") == "a", col("revenue").cast("long")).otherwise(1)
    settings = ForecastSettings(features=("t",), holdout=2)
    series_df = series.collect_series(
        monthly_df.withColumn("order_count", leaky_feature), ["key"], settings
    )
    assert (
        backtests.backtest(series_df, LINEAR_REGRESSION, settings=settings)
        .filter("is_holdout")
        .distinct()
        .count()
        == 2
    )


def test_linear_backtest(spark, sample_shop, fact):
    months = build_monthly_series(fact, [])[()]
    model = fit_linear_model(months[:-3])
    baseline = fmean(month.revenue for month in months[3:-3])
    expected = [
        (
            months[t].name,
            t >= len(months) - 3,
            float(months[t].revenue),
            float(model(features(months, t))),
            baseline,
        )
        for t in range(3, len(months))
    ]
    assert_same_rows(queries.linear_backtest(spark, sample_shop), expected)


def test_linear_forecast(spark, sample_shop, fact):
    history = build_monthly_series(fact, [])[()]
    months = history + forecast(history, 3)
    expected = [
        (
            step,
            months[t].name,
            *map(float, features(months, t)),
            float(months[t].revenue),
        )
        for step, t in enumerate(range(len(history), len(months)), 1)
    ]
    assert_same_rows(queries.linear_forecast(spark, sample_shop), expected)


def test_forecast_without_price_anomalies(spark, sample_shop, fact):
    variants = {"all": fact, "without_anomalies": [row for row in fact if not row.side]}
    expected = [
        (variant, step, month.name, float(month.revenue))
        for variant, rows in variants.items()
        for step, month in enumerate(forecast(build_monthly_series(rows, [])[()], 3), 1)
    ]
    assert_same_rows(
        queries.forecast_without_price_anomalies(spark, sample_shop), expected
    )


def test_linear_backtest_by_seller(spark, sample_shop, fact):
    series_by_seller = build_monthly_series(fact, ["seller_id"])
    expected = [
        (*key, len(months) - 6, *expected_holdout_metrics(months))
        for key, months in series_by_seller.items()
    ]
    assert_same_rows(
        queries.linear_backtest_by_seller(spark, sample_shop), expected, 1e-7
    )


def test_linear_forecast_by_state_category(spark, sample_shop, fact):
    series_by_state_category = build_monthly_series(fact, [STATE, CATEGORY])
    expected = [
        (*key, *row)
        for key, months in series_by_state_category.items()
        for row in expected_forecast_rows(months)
    ]
    assert_same_rows(
        queries.linear_forecast_by_state_category(spark, sample_shop), expected, 1e-7
    )


def test_year_ahead_forecast_by_state(spark, sample_shop, fact):
    expected = [
        (*key, step, month.name, float(month.revenue))
        for key, months in build_monthly_series(fact, [STATE]).items()
        for step, month in enumerate(forecast(months, 12), 1)
    ]
    assert_same_rows(
        queries.year_ahead_forecast_by_state(spark, sample_shop), expected, 1e-7
    )


def test_leak_free_backtest_includes_series_with_fewer_than_three_training_rows(
    spark, large_shop
):
    series_by_state = build_monthly_series(
        run_sql_definition(large_shop, "live_facts"), [STATE]
    )
    assert min(map(len, series_by_state.values())) < 9
    expected = []
    for key, months in series_by_state.items():
        model = fit_linear_model(months[:-3])
        for t, forecast_month in enumerate(forecast(months[:-3], 3), len(months) - 3):
            values = (
                months[t].revenue,
                model(features(months, t)),
                forecast_month.revenue,
            )
            expected.append((*key, months[t].name, *map(float, values)))
    assert_same_rows(
        queries.leak_free_backtest_by_state(spark, large_shop), expected, 1e-7
    )


def test_rolling_backtest_by_category(spark, sample_shop, fact):
    expected = []
    for key, months in build_monthly_series(fact, [CATEGORY]).items():
        for t in range(15, len(months)):
            predicted = fit_linear_model(months[:t])(features(months, t))
            baseline = fmean(m.revenue for m in months[3:t])
            expected.append(
                (
                    *key,
                    months[t].name,
                    t - 3,
                    float(months[t].revenue),
                    float(predicted),
                    baseline,
                )
            )
    assert_same_rows(
        queries.rolling_backtest_by_category(spark, sample_shop), expected, 1e-7
    )


def test_prediction_intervals_are_calibrated_on_rolling_origin_errors(
    spark, sample_shop, fact
):
    def revenue_scale(months):
        return fmean(abs(month.revenue) for month in months[3:][-12:])

    expected = []
    for key, months in build_monthly_series(fact, [STATE]).items():
        forecasts_by_origin = {
            origin: forecast(months[:origin], 3) for origin in range(15, len(months))
        }
        for offset, month in enumerate(forecast(months, 3)):
            scaled_errors = sorted(
                abs(months[origin + offset].revenue - predictions[offset].revenue)
                / revenue_scale(months[:origin])
                for origin, predictions in forecasts_by_origin.items()
                if origin + offset < len(months)
            )
            rank = math.ceil((len(scaled_errors) + 1) * 4 / 5)
            revenue = float(month.revenue)
            half_width = (
                scaled_errors[rank - 1] * revenue_scale(months)
                if rank <= len(scaled_errors)
                else None
            )
            bounds = (
                (None, None)
                if half_width is None
                else (max(revenue - half_width, 0.0), revenue + half_width)
            )
            expected.append(
                (*key, offset + 1, month.name, revenue, *bounds, len(scaled_errors))
            )
    assert_same_rows(
        queries.forecast_intervals_by_state(spark, sample_shop), expected, 1e-7
    )


@pytest.mark.parametrize("key", [STATE, CATEGORY])
def test_out_of_sample_interval_coverage_is_near_nominal(spark, large_shop, key):
    sales_df = series.monthly_sales(read_tables(spark, large_shop), [key])
    history_df = series.collect_series(
        sales_df.filter("year_month <= '2024-06'"), [key]
    )
    intervals_df = forecasting.forecast_intervals(
        history_df, LINEAR_REGRESSION, [key]
    ).drop("revenue")
    is_covered = col("revenue").between(col("lower"), col("upper")).cast("int")
    assert (
        0.7
        <= intervals_df.join(sales_df, [key, "year_month"])
        .agg(avg(is_covered))
        .first()[0]
        <= 0.95
    )


def test_ranking_without_order_count_uses_only_remaining_features(
    spark, sample_shop, fact
):
    months = [month._replace(orders=1) for month in build_monthly_series(fact, [])[()]]
    ranking_df = queries.compare_models_without_order_count(spark, sample_shop).cache()
    assert [row.model_rank for row in ranking_df.orderBy("mae").collect()] == [1, 2, 3]
    assert_same_rows(
        ranking_df.drop("model_rank").filter(col("model") == LINEAR_REGRESSION),
        [(LINEAR_REGRESSION, *expected_holdout_metrics(months))],
    )
    scrambled_df = series.monthly_sales(read_tables(spark, sample_shop)).withColumn(
        "order_count", F.hash("year_month")
    )
    settings = ForecastSettings(features=("t", "lag1", "lag2", "lag3", "rolling3"))
    scrambled_scores_df = backtests.score_models(
        series.collect_series(scrambled_df), settings=settings
    )
    assert_same_rows(
        ranking_df.select("model", "mae"),
        scrambled_scores_df.select("model", "mae").collect(),
    )


def test_tree_models_beat_baseline_and_ranking_reports_their_mae(spark, large_shop):
    def compute_mae(rows, column, is_holdout):
        return fmean(
            abs(row.revenue - row[column])
            for row in rows
            if row.is_holdout == is_holdout
        )

    ranking = queries.compare_forecast_models(spark, large_shop).collect()
    assert [row.model_rank for row in sorted(ranking, key=lambda row: row.mae)] == [
        1,
        2,
        3,
    ]
    metrics = {row.model: row for row in ranking}
    cases = [
        (RANDOM_FOREST, queries.forest_backtest, 0.4),
        (GRADIENT_BOOSTING, queries.boosted_backtest, 0.02),
    ]
    for model, query, max_train_mae_ratio in cases:
        rows = query(spark, large_shop).collect()
        assert compute_mae(
            rows, "predicted", False
        ) < max_train_mae_ratio * compute_mae(rows, "baseline", False)
        assert compute_mae(rows, "predicted", True) < 0.6 * compute_mae(
            rows, "baseline", True
        )
        assert metrics[model].mae == pytest.approx(compute_mae(rows, "predicted", True))
        assert metrics[model].baseline_mae == pytest.approx(
            compute_mae(rows, "baseline", True)
        )


def test_compare_models_by_state(spark, large_shop):
    rows = queries.compare_models_by_state(spark, large_shop).collect()
    series_by_state = build_monthly_series(
        run_sql_definition(large_shop, "live_facts"), [STATE]
    )
    expected_linear = [
        (*key, LINEAR_REGRESSION, *expected_holdout_metrics(months))
        for key, months in series_by_state.items()
    ]
    assert_same_rows(
        [row[:-1] for row in rows if row.model == LINEAR_REGRESSION],
        expected_linear,
        1e-7,
    )
    for model in (RANDOM_FOREST, GRADIENT_BOOSTING):
        assert sum(row.mae - row.baseline_mae for row in rows if row.model == model) < 0
    sorted_rows = sorted(
        rows, key=lambda row: (row[STATE], row.mae, MODELS.index(row.model))
    )
    assert [row.model_rank for row in sorted_rows] == [1, 2, 3] * len(series_by_state)


def test_each_category_is_forecast_with_its_best_model(spark, sample_shop, fact):
    rows_by_category = defaultdict(list)
    for row in (
        queries.forecast_revenue_by_category(spark, sample_shop)
        .orderBy("year_month")
        .collect()
    ):
        rows_by_category[row[:1]].append(row)
    series_by_category = build_monthly_series(fact, [CATEGORY])
    assert rows_by_category.keys() == series_by_category.keys()
    assert {rows[0].model for rows in rows_by_category.values()} == set(MODELS)
    for key, rows in rows_by_category.items():
        ((model, mae),) = {(row.model, row.holdout_mae) for row in rows}
        expected_linear, actuals = expected_forecast_rows(series_by_category[key]), [
            row.revenue for row in rows[:-3]
        ]
        assert mae <= expected_holdout_metrics(series_by_category[key])[0] + 1e-6
        assert [(row.year_month, row.type) for row in rows] == [
            (year_month, row_type) for year_month, _, row_type in expected_linear
        ]
        compare_end = len(rows) if model == LINEAR_REGRESSION else -3
        assert_same_rows(
            [row[1:4] for row in rows[:compare_end]],
            expected_linear[:compare_end],
            1e-7,
        )
        assert all(row.revenue >= 0 for row in rows[-3:])
        assert model != RANDOM_FOREST or all(
            min(actuals) <= row.revenue <= max(actuals) for row in rows[-3:]
        )


def test_chart_forecast_line_starts_at_last_actual_point(spark, sample_shop):
    points = [
        row[:2]
        for row in queries.forecast_revenue(spark, sample_shop)
        .orderBy("year_month")
        .collect()
    ]
    assert_same_rows(
        points[:-3],
        [row[:2] for row in run_sql_definition(sample_shop, "monthly_features")],
    )
    lines = {"actual": points[:-3], "forecast": points[-4:]}
    expected = [
        (line, month, position, revenue)
        for line in lines
        for position, (month, revenue) in enumerate(lines[line], 1)
    ]
    assert_same_rows(
        queries.forecast_chart_series(spark, sample_shop), expected, tolerance=0
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_revenue,
        queries.forecast_chart_series,
        queries.forecast_revenue_by_category,
        queries.forecast_without_price_anomalies,
        queries.boosted_backtest,
        queries.leak_free_backtest_by_state,
        queries.rolling_backtest_by_category,
        queries.pooled_forecast_by_product,
    ],
)
def test_insufficient_history_returns_no_rows(spark, odd_shop, query):
    assert query(spark, odd_shop).collect() == []


def test_pooled_boosted_model_beats_per_product_baselines(spark, sample_shop, fact):
    rows = queries.pooled_forecast_by_product(spark, sample_shop).collect()
    expected = []
    for key, months in build_monthly_series(fact, ["product_id"]).items():
        baseline = fmean(month.revenue for month in months[3:-3])
        expected += [
            (*key, month.name, "holdout", float(month.revenue), baseline)
            for month in months[-3:]
        ]
        expected += [
            (*key, month.name, "forecast", None, baseline)
            for month in forecast(months, 3)
        ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row.predicted < math.inf for row in rows)
    holdout = [row for row in rows if row.type == "holdout"]
    assert median(abs(r.revenue - r.predicted) for r in holdout) < median(
        abs(r.revenue - r.baseline) for r in holdout
    )


def test_pooled_model_is_scale_invariant_over_long_horizon(spark):
    scales = {"small": 0.01, "large": 5000.0}
    monthly_df = make_monthly_df(
        spark,
        **{
            key: [scale * revenue for revenue in RISING_REVENUES]
            for key, scale in scales.items()
        },
    )
    settings = ForecastSettings(horizon=5, features=("lag1",))
    result = pooled.pooled_forecast(
        series.collect_series(monthly_df, ["key"]),
        ["key"],
        settings,
        LinearRegression(),
    )
    expected = [
        (key, scale * 100 * step)
        for key, scale in scales.items()
        for step in range(8, 16)
    ]
    assert_same_rows(result.select("key", "predicted"), expected, 1e-6)


def test_multi_task_pooled_fit_is_deterministic_and_excludes_holdout(
    spark, sample_shop, monkeypatch
):
    monkeypatch.setattr(pooled, "_MIN_ROWS_PER_TASK", 500)
    keys = ["product_id"]
    settings = ForecastSettings(trees=3)
    series_df = series.collect_series(
        series.monthly_sales(read_tables(spark, sample_shop), keys), keys
    )

    def predict_holdout(df):
        result = pooled.pooled_forecast(df, keys, settings).filter(
            col("type") == "holdout"
        )
        return result.select(*keys, "year_month", "predicted").collect()

    def inflate_holdout_revenue(month):
        return month.withField(
            "revenue", when(month["is_holdout"], 1e6).otherwise(month["revenue"])
        )

    inflated_df = series_df.repartition(5).withColumn(
        "months", transform("months", inflate_holdout_revenue)
    )
    assert_same_rows(
        predict_holdout(inflated_df), predict_holdout(series_df), tolerance=0
    )


def test_pooled_predictions_are_independent_of_task_count(
    spark, large_shop, monkeypatch
):
    keys, results = ["product_id"], []
    series_df = series.collect_series(
        series.monthly_sales(read_tables(spark, large_shop), keys), keys
    ).cache()
    total_months = series_df.agg(F.sum(size("months"))).first()[0]
    assert total_months - 3 * series_df.count() > 10_000
    for num_tasks in (1, 4):
        monkeypatch.setattr(
            pooled, "_MIN_ROWS_PER_TASK", math.ceil(total_months / num_tasks)
        )
        results.append(
            pooled.pooled_forecast(series_df, keys, ForecastSettings(trees=5)).collect()
        )
    assert_same_rows(*results)
