"""Business reporting queries: revenue, sellers, deliveries, satisfaction and payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if

from orderlens.jobs import ANOMALY_TABLE, FACT_TABLE, clean, dashboard
from orderlens.operators import kpis, satisfaction, shipping
from orderlens.operators.anomalies import detect_anomalies
from orderlens.operators.facts import build_order_sales, build_sold_items, with_customer
from orderlens.operators.fences import fit_fences
from orderlens.operators.frames import drop_null_keys
from orderlens.sources.schemas import CATEGORY, STATE
from orderlens.sources.store import Store
from orderlens.sources.tables import Tables, read_tables


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's headline KPIs and their labels from the stored fact and anomaly tables."""
    store = Store.temporary(spark)
    clean.store_facts(store, read_tables(spark, data_dir))
    store.write(ANOMALY_TABLE, detect_anomalies(store.read(FACT_TABLE)))
    return dashboard.headline(store)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for every combination of the month, state and category filters."""
    tables = read_tables(spark, data_dir)
    return kpis.compute_kpi_cube(
        build_order_sales(
            tables, [STATE, CATEGORY], iqr_count=count_if(_is_price_anomaly(tables))
        )
    )


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts by month and category, with rollups, using only stored sketches."""
    store = Store.temporary(spark)
    store.write(
        "order_sketches",
        kpis.order_sketches(build_sold_items(read_tables(spark, data_dir), [CATEGORY])),
    )
    return kpis.roll_up_sketches(store.read("order_sketches"))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, price anomalies and customer satisfaction per seller."""
    tables = read_tables(spark, data_dir)
    sales_df = build_order_sales(
        tables, ["seller_id"], iqr_count=count_if(_is_price_anomaly(tables))
    )
    return satisfaction.score_sellers(
        drop_null_keys(sales_df, ["seller_id"]),
        tables["order_reviews"],
        tables["sellers"],
    )


def review_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer satisfaction per category, separately for normal prices and price anomalies."""
    tables = read_tables(spark, data_dir)
    group_keys = [CATEGORY, "iqr_price_flag"]
    flagged_items_df = tables["order_items"].withColumn(
        "iqr_price_flag", _is_price_anomaly(tables)
    )
    sales_df = build_order_sales(
        tables.replacing(order_items=flagged_items_df), group_keys
    )
    return satisfaction.aggregate_satisfaction(
        sales_df, tables["order_reviews"], group_keys
    )


def delivery_times_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery times and delays per customer state and purchase month."""
    tables = read_tables(spark, data_dir)
    delivered_df = with_customer(
        shipping.get_delivered_orders(tables["shop_orders"]), tables
    )
    return shipping.aggregate_delivery_times(delivered_df, [STATE, "year_month"])


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median freight per 100 km band of seller-to-customer distance."""
    return shipping.freight_by_band(
        shipping.build_shipments(read_tables(spark, data_dir))
    )


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by month and payment method, counting each payment once rather than per item."""
    tables = read_tables(spark, data_dir)
    return kpis.payment_mix(build_order_sales(tables), tables["order_payments"])


def _is_price_anomaly(tables: Tables) -> Column:
    return fit_fences(build_sold_items(tables)).outside("price")
