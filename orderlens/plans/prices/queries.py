"""Queries that detect outliers in prices, freight charges and totals using quantiles and IQR fences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from orderlens.operators import fences, thresholds
from orderlens.operators.facts import build_order_sales, build_sold_items
from orderlens.operators.series import monthly_sales
from orderlens.sources.schemas import CATEGORY, STATE
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import read_tables

_ORDER_ITEM_KEYS = ("order_id", "order_item_id")


def price_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantiles and fences used by both price flags, and the item count beyond each threshold."""
    return thresholds.price_thresholds(build_sold_items(read_tables(spark, data_dir)))


def iqr_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sold items priced outside the IQR fences fitted on all sales."""
    tables = read_tables(spark, data_dir)
    price_fences = fences.fit_fences(build_sold_items(tables))
    outliers = fences.find_outliers(
        build_sold_items(tables, [STATE, CATEGORY]), "price", price_fences
    )
    return outliers.select(
        *_ORDER_ITEM_KEYS, "order_date", "price", STATE, CATEGORY, "side"
    )


def iqr_anomalies_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category, so that expensive categories do not dominate the results."""
    sales = build_sold_items(read_tables(spark, data_dir), [CATEGORY])
    return fences.find_group_outliers(
        sales.select(*_ORDER_ITEM_KEYS, CATEGORY, "price"), "price", [CATEGORY]
    )


def freight_anomalies_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find freight outliers within each state, since freight varies too much by region for global fences."""
    sales = build_sold_items(read_tables(spark, data_dir), [STATE])
    return fences.find_group_outliers(
        sales.select(*_ORDER_ITEM_KEYS, STATE, "freight_value"),
        "freight_value",
        [STATE],
    )


def order_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total value is an outlier, including bulk orders with no item-level price outliers."""
    tables = read_tables(spark, data_dir)
    iqr_count = count_if(fences.fit_fences(build_sold_items(tables)).outside("price"))
    orders = build_order_sales(tables, iqr_count=iqr_count).withColumnRenamed(
        "revenue", "order_value"
    )
    orders = materialize(
        orders.select("order_id", "order_value", "item_count", "iqr_count")
    )
    return fences.find_outliers(
        orders, "order_value", fences.fit_fences(orders, "order_value")
    )


def fence_multiplier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items and orders flagged with the standard 1.5 IQR multiplier and three larger ones."""
    return thresholds.sweep_fence_multipliers(
        build_sold_items(read_tables(spark, data_dir))
    )


def monthly_fence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price thresholds as of each month end and count the items they would have flagged."""
    return thresholds.compute_fence_history(
        build_sold_items(read_tables(spark, data_dir))
    )


def iterated_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-free price range per category by refitting its fences without outliers until they converge."""
    return fences.fit_fences_iteratively(
        build_sold_items(read_tables(spark, data_dir), [CATEGORY]), "price", [CATEGORY]
    )


def unusual_seller_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a seller's revenue is an outlier that would distort a forecast."""
    return fences.find_outlier_months(
        monthly_sales(read_tables(spark, data_dir), ["seller_id"]), ["seller_id"]
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price quartiles and outlier quantile, overall and per category, in a single pass."""
    return thresholds.estimate_price_quantiles(
        build_sold_items(read_tables(spark, data_dir), [CATEGORY])
    )


def approx_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sold item with both price flags, computed from approximate thresholds."""
    return thresholds.flag_prices_approximately(
        build_sold_items(read_tables(spark, data_dir)).select(
            *_ORDER_ITEM_KEYS, "price"
        )
    )
