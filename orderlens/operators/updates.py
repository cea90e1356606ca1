"""Resolve updated and late-arriving orders to their latest version and restate monthly totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderlens.functions.numbers import money_sum
from orderlens.operators.facts import (
    aggregate_by_order,
    filter_priced_items,
    filter_sold_orders,
)
from orderlens.operators.frames import drop_null_keys
from orderlens.sources.tables import Tables

# Sort key for the versions of an order. Both columns are null if the order was never updated.
VERSION_COLUMNS = ("changed_at", "update_id")


def latest_version_struct(*columns: str) -> Column:
    """Return an aggregate expression for a struct of the version columns and ``columns`` of the latest version."""
    return F.max(struct(*VERSION_COLUMNS, *columns))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the row with the latest ``changed_at`` and breaking ties by highest ``update_id``."""
    value_columns = [
        name for name in versions.columns if name not in ("order_id", *VERSION_COLUMNS)
    ]
    latest = versions.groupBy("order_id").agg(
        latest_version_struct(*value_columns).alias("latest")
    )
    return latest.select("order_id", "latest.*").select(versions.columns)


def restate_months(tables: Tables, updates: DataFrame) -> DataFrame:
    """Compute monthly revenue and order counts before and after the updates, and the orders added and removed.

    Order updates do not affect items, so items are aggregated once and reused for both versions.
    """
    latest_updates = get_latest_versions(updates)
    orders_before = filter_sold_orders(tables["shop_orders"]).select(
        "order_id", col("year_month").alias("before")
    )
    orders_after = filter_sold_orders(latest_updates).select(
        "order_id", col("year_month").alias("after")
    )
    updated_orders = latest_updates.select("order_id", lit(True).alias("touched")).join(
        orders_after, "order_id", "left"
    )
    order_months = orders_before.join(updated_orders, "order_id", "full").withColumn(
        "after", when(col("touched"), col("after")).otherwise(col("before"))
    )
    sales = aggregate_by_order(filter_priced_items(tables["order_items"])).join(
        order_months, "order_id"
    )
    exploded_sales = sales.withColumn(
        "year_month", explode(array_distinct(array("before", "after")))
    )

    in_month_before, in_month_after = (
        col(version).eqNullSafe(col("year_month")) for version in ("before", "after")
    )
    return (
        drop_null_keys(exploded_sales, ["year_month"])
        .groupBy("year_month")
        .agg(
            zeroifnull(money_sum(when(in_month_before, col("revenue")))).alias(
                "revenue_before"
            ),
            zeroifnull(money_sum(when(in_month_after, col("revenue")))).alias(
                "revenue_after"
            ),
            count_if(in_month_before).alias("orders_before"),
            count_if(in_month_after).alias("orders_after"),
            count_if(in_month_after & ~in_month_before).alias("orders_added"),
            count_if(in_month_before & ~in_month_after).alias("orders_removed"),
        )
    )
