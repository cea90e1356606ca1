"""Headline KPIs and their rollups by month, state and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    zeroifnull,
)

from orderlens.functions.labels import (
    format_count,
    format_currency,
    format_count_with_percent,
)
from orderlens.functions.numbers import money_sum, nan_to_null, percentage, total
from orderlens.operators.anomalies import anomaly_count_aggs
from orderlens.operators.facts import aggregate_by_order
from orderlens.operators.frames import cross_join_summaries
from orderlens.sources.schemas import CATEGORY, STATE

# 2**15 HyperLogLog registers give a distinct count with a standard error of about 0.6%, using at most 16 kB.
SKETCH_BITS = 15


def compute_headline_kpis(fact: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return one row with revenue, order count, average order value and anomaly rate, plus formatted labels."""
    sales_totals = aggregate_by_order(fact).agg(
        zeroifnull(money_sum("revenue")).alias("total_revenue"),
        count("*").alias("total_orders"),
        total("item_count").alias("item_count"),
    )
    avg_order_value = try_divide("total_revenue", "total_orders")
    anomaly_pct = percentage("anomaly_count", "item_count")
    return cross_join_summaries(
        sales_totals, anomalies.agg(*anomaly_count_aggs())
    ).select(
        "total_revenue",
        "total_orders",
        avg_order_value.alias("avg_order_value"),
        "item_count",
        "iqr_count",
        "anomaly_count",
        anomaly_pct.alias("anomaly_pct"),
        format_currency("total_revenue", 0).alias("revenue_label"),
        format_count("total_orders").alias("orders_label"),
        format_currency(avg_order_value, 2).alias("avg_label"),
        format_count_with_percent("anomaly_count", anomaly_pct).alias("anomaly_label"),
    )


def compute_kpi_cube(order_categories: DataFrame) -> DataFrame:
    """Compute a KPI cube over month, state and category, with exact distinct order counts.

    The input has one row per order and category, with an ``iqr_count``. An order has one month
    and one state, so order counts are additive except across categories. They are pre-aggregated
    per category and for all categories combined, then summed. ``rollup_level`` is a bitmask of
    the rolled-up dimensions: 4 for month, 2 for state and 1 for category.
    """
    order_keys = ["order_id", "year_month", STATE]
    count_cols = ["item_count", "iqr_count"]
    aggs = [
        money_sum("revenue").alias("revenue"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    preaggregated_df = (
        order_categories.groupingSets(
            [[*order_keys, CATEGORY], order_keys], *order_keys, CATEGORY
        )
        .agg(grouping(CATEGORY).alias("all_categories"), *aggs)
        .groupBy("year_month", STATE, CATEGORY, "all_categories")
        .agg(count("*").alias("order_count"), *aggs)
    )
    category_keys = [CATEGORY, "all_categories"]
    grouping_sets = [["year_month", STATE], ["year_month"], [STATE], []]
    rollup_level = (
        4 * grouping("year_month") + 2 * grouping(STATE) + col("all_categories")
    )
    cube = preaggregated_df.groupingSets(
        [[*dims, *category_keys] for dims in grouping_sets],
        *grouping_sets[0],
        *category_keys
    ).agg(
        rollup_level.alias("rollup_level"),
        F.sum("order_count").alias("order_count"),
        *aggs
    )
    avg_order_value = (col("revenue") / col("order_count")).alias("avg_order_value")
    return cube.select(
        "rollup_level",
        "year_month",
        STATE,
        CATEGORY,
        "revenue",
        "order_count",
        *count_cols,
        avg_order_value
    )


def order_sketches(sales: DataFrame) -> DataFrame:
    """Return the item count and a mergeable HyperLogLog sketch of order IDs per month and category."""
    sketch = hll_sketch_agg("order_id", SKETCH_BITS)
    return sales.groupBy("year_month", CATEGORY).agg(
        count("*").alias("item_count"), sketch.alias("orders")
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders by month and category (``rollup_level`` 0), month (1), category (2) and overall (3)."""
    cube = sketches.cube("year_month", CATEGORY).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("item_count").alias("item_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
    )
    return cube.select(
        "rollup_level", "year_month", CATEGORY, "item_count", "approx_orders"
    )


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments for sold orders by purchase month and payment method."""
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payment_count"),
        money_sum(nan_to_null("payment_value")).alias("paid"),
    )
    monthly_payments = (
        order_payments.join(orders.select("order_id", "year_month"), "order_id")
        .groupBy("year_month", "payment_type")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            count("*").alias("order_count"),
            zeroifnull(money_sum("paid")).alias("paid"),
        )
    )
    month_total = F.round(F.sum("paid").over(Window.partitionBy("year_month")), 6)
    return monthly_payments.withColumn("paid_pct", percentage("paid", month_total))
