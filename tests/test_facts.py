from datetime import datetime

from pyspark.sql.functions import lit

from orderlens.operators import facts
from orderlens.settings import CleanSettings
from orderlens.sources.schemas import CATEGORY, PURCHASE_TIME, STATE
from orderlens.sources.tables import read_tables
from tests.odd_shop import item, order
from tests.support import assert_same_rows, get_executed_plan, write_tables


def test_fact_rows_match_hand_computed_values(spark, odd_shop):
    fact_df = facts.build_fact_orders(read_tables(spark, odd_shop)).filter(
        "year_month < '2024-03'"
    )
    assert_same_rows(
        fact_df.select("order_id", "revenue", "total_payment", STATE, CATEGORY),
        [
            ("o1", 110.0, 270.0, "KV", "books"),
            ("o1", 110.0, 270.0, "KV", "books"),
            ("o1", 50.0, 270.0, "KV", None),
            ("o2", 25.0, 24.99, "kv", None),
            ("o3", 33.0, None, None, None),
        ],
    )


def test_preserves_extra_columns_and_accepts_missing_or_already_parsed_timestamps(
    spark, odd_shop
):
    tables = read_tables(spark, odd_shop)
    orders = facts.parse_order_times(tables["shop_orders"]).drop("order_approved_at")
    modified_tables = tables.replacing(
        shop_orders=orders.withColumn("channel", lit("app")),
        order_items=tables["order_items"].withColumn("gift", lit(True)),
    )
    baseline_df = facts.fact_rows(tables).drop("order_approved_at")
    fact_df = facts.fact_rows(modified_tables)
    assert set(fact_df.columns) == {*baseline_df.columns, "channel", "gift"}
    assert dict(fact_df.dtypes)[PURCHASE_TIME] == "timestamp_ntz"
    assert_same_rows(fact_df.select(baseline_df.columns), baseline_df.collect())


def test_custom_format_timestamps_are_not_reparsed_to_filter_undated_orders(
    spark, tmp_path
):
    timestamps = [
        "17/08/2023 14:05",
        None,
        "",
        "31/02/2023 14:05",
        "7/8/2023 14:05",
        "2023-08-17 14:05:00",
    ]
    orders = [
        order(f"o{i}", None, "delivered", timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    items = [item(order_row[0], 1, None, None, 10.0, 1.0) for order_row in orders]
    tables = read_tables(
        spark, write_tables(tmp_path, {"shop_orders": orders * 2, "order_items": items})
    )
    settings = CleanSettings(time_format="dd/MM/yyyy HH:mm")
    fact_df = facts.build_fact_orders(tables, settings)
    (parse_node,) = (
        node
        for node in get_executed_plan(fact_df).splitlines()
        if "gettimestamp" in node
    )
    assert "Project" in parse_node
    assert_same_rows(
        fact_df.select("order_id", PURCHASE_TIME),
        [("o0", datetime(2023, 8, 17, 14, 5))] * 2,
    )
    assert_same_rows(
        facts.build_price_histogram(tables, settings),
        [(True, 10.0, 2), (False, None, 10)],
    )


def test_statuses_and_outlier_quantile_are_configurable(spark, odd_shop):
    settings = CleanSettings(
        statuses=("canceled", "shipped", "invoiced"), outlier_quantile=0.5
    )
    fact_df = facts.build_fact_orders(read_tables(spark, odd_shop), settings)
    assert_same_rows(
        fact_df.select("order_id", "price_outlier"),
        [("o4", False), ("o2", False), ("o3", True)],
    )
