"""Dashboard tables, built from the stored results of a run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderlens.functions.numbers import money_sum
from orderlens.functions.times import month_key
from orderlens.jobs import ANOMALY_TABLE, FACT_TABLE, FORECAST_TABLE, METRICS_TABLE
from orderlens.operators import anomalies, backtests, forecasting, kpis
from orderlens.sources.store import Store


def headline(store: Store) -> DataFrame:
    """Return the headline KPIs shown on the dashboard cards."""
    return kpis.compute_headline_kpis(store.read(FACT_TABLE), store.read(ANOMALY_TABLE))


def forecast_chart(store: Store) -> DataFrame:
    """Return the actual and forecast chart points for each stored series."""
    forecast_df = store.read(FORECAST_TABLE)
    keys = forecast_df.drop("year_month", "revenue", "type").columns
    return forecasting.build_chart_series(forecast_df, keys).orderBy(
        *keys, "line_name", "point_no"
    )


def model_ranking(store: Store) -> DataFrame:
    """Rank the models for each stored series, best first."""
    metrics_df = store.read(METRICS_TABLE)
    keys = metrics_df.drop(*backtests.METRIC_COLUMNS).columns
    return backtests.rank_models(metrics_df, keys).orderBy(*keys, "model_rank")


def state_choices(store: Store) -> DataFrame:
    """Return the state filter options for the anomaly chart."""
    return anomalies.count_anomalies_by_state(store.read(ANOMALY_TABLE))


def category_chart(store: Store, state: str = anomalies.ALL_STATES) -> DataFrame:
    """Return the top ten categories by anomaly count, for one state or all. An unknown state returns no rows."""
    return anomalies.get_top_categories(
        anomalies.filter_by_state(store.read(ANOMALY_TABLE), state)
    )


def monthly_overview(store: Store) -> DataFrame:
    """Combine the four result tables of a single-series run into one row per month with sales or a forecast."""
    sales_by_month = store.read(FACT_TABLE).groupBy("year_month")
    anomalies_by_month = store.read(ANOMALY_TABLE).groupBy(
        month_key("order_date").alias("year_month")
    )
    series_df = store.read(FORECAST_TABLE).withColumnsRenamed(
        {"type": "series_type", "revenue": "series_revenue"}
    )
    best_model_df = backtests.select_best_models(store.read(METRICS_TABLE)).select(
        "model"
    )
    measure_cols = ["item_count", "revenue", "iqr_count", "anomaly_count"]
    return (
        sales_by_month.agg(
            count("*").alias("item_count"), money_sum("revenue").alias("revenue")
        )
        .join(
            anomalies_by_month.agg(*anomalies.anomaly_count_aggs()),
            "year_month",
            "left",
        )
        .join(series_df, "year_month", "full")
        .fillna(0, measure_cols)
        .select(
            "year_month",
            *measure_cols,
            "series_type",
            "series_revenue",
            best_model_df.scalar().alias("best_model")
        )
    )
