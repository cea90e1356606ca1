"""Delivery time statistics and freight cost by shipping distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    when,
)

from orderlens.functions.numbers import haversine_km, nan_to_null
from orderlens.functions.times import days_between
from orderlens.operators.facts import (
    join_items,
    filter_priced_items,
    filter_sold_orders,
)
from orderlens.operators.frames import null_safe_join, drop_null_keys
from orderlens.operators.quantiles import exact_quantiles, quantiles_from_counts
from orderlens.sources.schemas import PURCHASE_TIME
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables

BAND_KM = 100


def get_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return delivered orders with valid timestamps, adding the delivery time in ``days`` and a ``late`` flag.

    An order is late if its delivery date is after the estimated date. Orders with no estimate are not late.
    """
    delivered_at = col("order_delivered_customer_date")
    estimated_at = col("order_estimated_delivery_date")
    is_late = coalesce(
        delivered_at.cast("date") > estimated_at.cast("date"), lit(False)
    )
    return (
        filter_sold_orders(orders, ["delivered"])
        .filter(delivered_at >= col(PURCHASE_TIME))
        .withColumns(
            {"days": days_between(col(PURCHASE_TIME), delivered_at), "late": is_late}
        )
    )


def aggregate_delivery_times(
    delivered_orders: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate :func:`get_delivered_orders` by ``keys``: mean, median and p90 delivery days, and late order count."""
    counts = materialize(
        delivered_orders.groupBy(*keys, col("days").alias("value")).agg(
            count("*").alias("weight"), count_if("late").alias("late_orders")
        )
    )
    totals = counts.groupBy(*keys).agg(
        F.sum("weight").alias("order_count"),
        _weighted_mean().alias("avg_days"),
        F.sum("late_orders").alias("late_orders"),
    )
    quantiles = quantiles_from_counts(
        counts, {"median_days": 0.5, "p90_days": 0.9}, keys
    )
    return null_safe_join(totals, quantiles, keys).select(
        *keys, "order_count", "avg_days", "median_days", "p90_days", "late_orders"
    )


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return one ``position`` per ``zip_prefix``, using the median latitude and longitude for robustness to outliers."""
    points = geolocation.select(
        col("geolocation_zip_code_prefix").alias("zip_prefix"),
        nan_to_null("geolocation_lat").alias("lat"),
        nan_to_null("geolocation_lng").alias("lng"),
    )
    coordinates = drop_null_keys(points, points.columns).unpivot(
        "zip_prefix", ["lat", "lng"], "axis", "degrees"
    )
    medians = exact_quantiles(
        coordinates, "degrees", {"median": 0.5}, ["zip_prefix", "axis"]
    )
    axis_columns = (
        F.max(when(col("axis") == axis, col("median"))).alias(axis)
        for axis in ("lat", "lng")
    )
    return medians.groupBy("zip_prefix").agg(struct(*axis_columns).alias("position"))


def build_shipments(tables: Tables) -> DataFrame:
    """Return sold items with the seller-to-customer ``distance_km``, which is null if either position is unknown."""
    centroids = materialize(compute_zip_centroids(tables["geolocation"]))

    def join_position(df: DataFrame, entity: str, table_name: str) -> DataFrame:
        zip_prefixes = tables[table_name].select(
            f"{entity}_id", col(f"{entity}_zip_code_prefix").alias("zip_prefix")
        )
        positions = zip_prefixes.join(centroids, "zip_prefix").select(
            f"{entity}_id", col("position").alias(f"{entity}_position")
        )
        return df.join(materialize(positions), f"{entity}_id", "left")

    items = join_position(
        filter_priced_items(tables["order_items"]), "seller", "sellers"
    )
    orders = join_position(
        filter_sold_orders(tables["shop_orders"]), "customer", "customers"
    )
    distance = haversine_km(col("seller_position"), col("customer_position"))
    return join_items(items, orders).withColumn("distance_km", distance)


def freight_by_band(shipments: DataFrame, band_km: int = BAND_KM) -> DataFrame:
    """Compute the item count and mean and median freight per distance band; unknown distances get a null band."""
    band = (floor(col("distance_km") / band_km) * band_km).cast("int")
    grouped = shipments.groupBy(
        band.alias("band_km"), col("freight_value").alias("value")
    )
    counts = materialize(grouped.agg(count("*").alias("weight")))
    totals = counts.groupBy("band_km").agg(
        F.sum("weight").alias("item_count"), _weighted_mean().alias("avg_freight")
    )
    medians = quantiles_from_counts(
        drop_null_keys(counts, ["value"]), {"median_freight": 0.5}, ["band_km"]
    )
    return null_safe_join(totals, medians.drop("value_count"), ["band_km"], "left")


def _weighted_mean() -> Column:
    """Return an aggregate expression for the mean of ``value`` weighted by ``weight``, ignoring null values."""
    value, weight = col("value"), col("weight")
    return F.sum(value * weight) / F.sum(when(value.isNotNull(), weight))
