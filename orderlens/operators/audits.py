"""Data quality reports: rejected rows, duplicate order lines and referential integrity."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from orderlens.functions.numbers import money_sum, nan_to_null, to_cents, total
from orderlens.functions.times import parse_time
from orderlens.operators.facts import (
    has_price,
    has_sold_status,
    join_items,
    outer_join_items,
    payment_totals,
    filter_priced_items,
    filter_sold_orders,
)
from orderlens.operators.frames import union_by_name, drop_null_keys
from orderlens.settings import SOLD_STATUSES
from orderlens.sources.schemas import CATEGORY, ORDER_TIMES, PURCHASE_TIME
from orderlens.sources.tables import Tables


class ForeignKey(NamedTuple):
    """A child table column that references the column of the same name in a parent table."""

    child_table: str
    key_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("order_payments", "order_id", "shop_orders"),
    ForeignKey("order_reviews", "order_id", "shop_orders"),
    ForeignKey("shop_orders", "customer_id", "customers"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "seller_id", "sellers"),
    ForeignKey("products", "product_category_name", "category_translation"),
)


def audit_order_times(orders: DataFrame) -> DataFrame:
    """Return null, invalid and valid counts and the min/max timestamp per order status and timestamp column."""
    time_columns = [name for name in ORDER_TIMES if name in orders.columns]
    timestamps = orders.unpivot(
        "order_status", time_columns, "column_name", "text"
    ).withColumn("time", parse_time("text"))
    return timestamps.groupBy("order_status", "column_name").agg(
        (count("*") - count("text")).alias("null_count"),
        (count("text") - count("time")).alias("invalid_count"),
        count("time").alias("valid_count"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )


def find_rejected_rows(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = SOLD_STATUSES
) -> DataFrame:
    """Return the joined rows dropped during cleaning, with the first failed rule as ``reason``."""
    joined = outer_join_items(
        items, orders.withColumn("undated", parse_time(PURCHASE_TIME).isNull())
    )
    reason = (
        when(col("undated"), "no_purchase_time")
        .when(~col("has_item"), "no_items")
        .when(~has_price(), "no_price")
        .when(~has_sold_status(statuses), "status")
    )
    rejected = drop_null_keys(
        joined.withColumns({"price": nan_to_null("price"), "reason": reason}),
        ["reason"],
    )
    return rejected.select(
        "order_id", "order_item_id", "order_status", PURCHASE_TIME, "price", "reason"
    )


def audit_row_counts(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = SOLD_STATUSES
) -> DataFrame:
    """Return a single row that reconciles the source order and item counts with the fact table row count."""
    item_counts = items.groupBy("order_id").agg(
        count("*").alias("lines"), count_if(has_price()).alias("priced")
    )
    order_flags = orders.select(
        "order_id",
        parse_time(PURCHASE_TIME).isNotNull().alias("dated"),
        has_sold_status(statuses).alias("sold"),
    )
    is_dated, is_sold = col("dated"), col("sold")
    joined_row_count = total(coalesce("lines", lit(1)), where=is_dated.isNotNull())
    return order_flags.join(item_counts, "order_id", "full").agg(
        count(is_dated).alias("order_rows"),
        total("lines").alias("item_rows"),
        total("lines", where=is_dated.isNull()).alias("orphan_item_rows"),
        count_if(col("lines").isNull()).alias("empty_orders"),
        joined_row_count.alias("joined_rows"),
        (joined_row_count - total("priced", where=is_dated)).alias("dropped_missing"),
        total("priced", where=is_dated & ~is_sold).alias("dropped_status"),
        total("priced", where=is_dated & is_sold).alias("fact_rows"),
    )


def audit_foreign_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return null, unmatched and unreferenced key counts and the maximum rows per key for each foreign key."""

    def audit_foreign_key(foreign_key: ForeignKey) -> DataFrame:
        key = col(foreign_key.key_column)
        child_counts = (
            tables[foreign_key.child_table]
            .groupBy(key)
            .agg(count("*").alias("children"))
        )
        parent_counts = (
            tables[foreign_key.parent_table]
            .groupBy(key)
            .agg(count("*").alias("parents"))
        )
        is_unmatched = key.isNotNull() & col("parents").isNull()
        return child_counts.join(parent_counts, foreign_key.key_column, "full").agg(
            *(lit(value).alias(name) for name, value in foreign_key._asdict().items()),
            total("children").alias("child_rows"),
            total("children", where=key.isNull()).alias("null_rows"),
            total("children", where=is_unmatched).alias("unmatched_rows"),
            count_if(is_unmatched).alias("unmatched_keys"),
            total("parents", where=col("children").isNull()).alias("unused_parents"),
            zeroifnull(F.max(when(key.isNotNull(), col("children")))).alias(
                "max_rows_per_key"
            ),
        )

    return union_by_name(map(audit_foreign_key, foreign_keys))


def repeated_lines(line_sales: DataFrame) -> DataFrame:
    """Return monthly counts of duplicated order lines, with revenue before and after deduplication.

    The input must have one row per order and ``order_item_id``.
    """
    return line_sales.groupBy("year_month").agg(
        F.sum("item_count").alias("item_count"),
        count("*").alias("line_count"),
        count_if(col("item_count") > 1).alias("repeated_lines"),
        money_sum("revenue").alias("revenue"),
        money_sum(col("revenue") / col("item_count")).alias("revenue_once"),
    )


def find_untranslated_sales(tables: Tables) -> DataFrame:
    """Aggregate sales that have no English category name by ``reason`` and source category."""
    products = tables["products"].select(
        "product_id", "product_category_name", lit(True).alias("known")
    )
    translations = tables["category_translation"].select(
        "product_category_name", CATEGORY, lit(True).alias("listed")
    )
    reason = (
        when(col("known").isNull(), "unknown_product")
        .when(col("product_category_name").isNull(), "no_category")
        .when(col("listed").isNull(), "not_listed")
        .otherwise("null_name")
    )
    untranslated_items = (
        filter_priced_items(tables["order_items"])
        .join(products, "product_id", "left")
        .join(translations, "product_category_name", "left")
        .filter(col(CATEGORY).isNull())
        .withColumn("reason", reason)
    )
    sales = join_items(untranslated_items, filter_sold_orders(tables["shop_orders"]))
    return sales.groupBy("reason", "product_category_name").agg(
        count("*").alias("item_count"),
        count_distinct("product_id").alias("product_count"),
        money_sum("revenue").alias("revenue"),
    )


def reconcile_payments(order_sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each sold order's revenue and payments in whole cents, and classify the difference as ``outcome``."""
    gap = col("gap_cents")
    outcome = (
        when(gap.isNull(), "unpaid")
        .when(gap > 0, "overpaid")
        .when(gap < 0, "underpaid")
        .otherwise("matched")
    )
    return (
        order_sales.join(payment_totals(payments), "order_id", "left")
        .select(
            "order_id",
            to_cents("revenue").alias("revenue_cents"),
            to_cents("total_payment").alias("paid_cents"),
        )
        .withColumn("gap_cents", col("paid_cents") - col("revenue_cents"))
        .withColumn("outcome", outcome)
    )
