"""Physical plan tests with broadcast joins disabled and skewed data, where one key holds a third of the rows."""

import random
import re

import pytest

from orderlens.jobs import FACT_TABLE, clean, update
from orderlens.operators import anomalies, facts
from orderlens.plans.catalog import all_queries
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import read_tables
from tests.odd_shop import item, order
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_executed_plan,
    write_tables,
)


@pytest.fixture(scope="module")
def hot_shop(tmp_path_factory):
    """Write a skewed dataset where one order, product and customer each account for a third of the referencing rows."""
    rng = random.Random(0)
    ids = [f"{i:032x}" for i in range(6000)]

    def skewed_id():
        return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)

    tables = {
        "shop_orders": [
            order(
                key, skewed_id(), "delivered", f"2024-0{rng.randint(1, 9)}-01 10:00:00"
            )
            for key in ids
        ],
        "order_items": [
            item(
                skewed_id(),
                i,
                skewed_id(),
                skewed_id(),
                rng.randrange(99_999) / 100,
                1.0,
            )
            for i in range(30_000)
        ],
        "order_payments": [
            (skewed_id(), i, "card", 1, rng.randrange(99_999) / 100)
            for i in range(30_000)
        ],
        "customers": [(key, key, "01000", "lima", "KV") for key in ids],
        "products": [(key, "livro", 1, 1, 1, 1, 1) for key in ids],
        "category_translation": [("livro", "books")],
    }
    data_dir = tmp_path_factory.mktemp("hot_shop")
    for part in range(4):
        write_tables(data_dir, {name: rows[part::4] for name, rows in tables.items()})
    return str(data_dir)


@pytest.fixture(autouse=True)
def like_a_cluster(configure):
    """Scale Spark's size thresholds down to the test data and override the session's own tuning."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def get_skew_join_keys(plan: str) -> set[str]:
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))


def test_fact_joins_split_all_skewed_keys_without_losing_rows(spark, hot_shop):
    fact_df = facts.build_fact_orders(read_tables(spark, hot_shop))
    plan = get_executed_plan(fact_df)
    assert get_skew_join_keys(plan) >= {"order_id", "product_id", "customer_id"}
    assert not re.search("Python|Window|SinglePartition", plan)
    assert_same_rows(fact_df, run_sql_definition(hot_shop, "fact_orders"))


@pytest.mark.parametrize(
    ("unsplit_items", "order_key"),
    [(5_000, {"order_id"}), (facts.MAX_UNSPLIT_ITEMS, set())],
)
def test_clean_stage_splits_oversized_orders_and_skewed_products_and_customers(
    spark, hot_shop, store, monkeypatch, unsplit_items, order_key
):
    write, plans = store.write, []
    monkeypatch.setattr(facts, "MAX_UNSPLIT_ITEMS", unsplit_items)
    monkeypatch.setattr(
        store,
        "write",
        lambda name, df, by: plans.append(get_executed_plan(df)) or write(name, df, by),
    )
    clean.run(store, tables=read_tables(spark, hot_shop))
    (plan,) = plans
    assert get_skew_join_keys(plan) >= {"product_id", "customer_id", *order_key}
    assert_same_rows(
        store.read(FACT_TABLE), run_sql_definition(hot_shop, "fact_orders")
    )


def test_skew_join_applies_when_followed_by_group_by_order(spark, hot_shop):
    assert "order_id" in get_skew_join_keys(
        get_executed_plan(
            facts.aggregate_by_order(
                facts.build_sold_items(read_tables(spark, hot_shop))
            )
        )
    )


def test_skew_is_detected_with_thousands_of_shuffle_partitions(
    spark, hot_shop, configure
):
    configure({"spark.sql.shuffle.partitions": "2500"})
    assert "order_id" in get_skew_join_keys(
        get_executed_plan(facts.build_sold_items(read_tables(spark, hot_shop)))
    )


def test_warns_when_skew_join_is_disabled(spark, hot_shop, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    with pytest.warns(UserWarning, match="skewJoin.enabled=true"):
        facts.build_sold_items(read_tables(spark, hot_shop))


@pytest.mark.parametrize("name", ["repeated_line_report", "rejected_order_rows"])
def test_line_item_reports_use_skew_join_on_order_id(spark, hot_shop, name):
    assert "order_id" in get_skew_join_keys(
        get_executed_plan(all_queries()[name](spark, hot_shop))
    )


def test_refresh_uses_skew_joins_for_items_and_payments(
    spark, hot_shop, store, monkeypatch
):
    tables, plans = read_tables(spark, hot_shop), []
    clean.store_facts(store, tables)
    monkeypatch.setattr(
        update,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    update.refresh_facts(store, tables, tables["shop_orders"])
    _, rebuild_plan, _ = plans
    assert len(re.findall(r"Join\(skew=true\) \[order_id#", rebuild_plan)) >= 3
    assert_same_rows(
        store.read(FACT_TABLE), run_sql_definition(hot_shop, "fact_orders")
    )


def test_detect_anomalies_evaluates_scoring_udf_once(spark, hot_shop):
    plan = get_executed_plan(
        anomalies.detect_anomalies(
            materialize(facts.fact_rows(read_tables(spark, hot_shop)))
        )
    )
    assert plan.count("ArrowEvalPython") == 1


def test_monthly_revenue_prunes_columns_pushes_filters_and_shuffles_each_table_once(
    spark, hot_shop, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(all_queries()["monthly_revenue"](spark, hot_shop))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:string,price:double,freight_value:double",
        "order_id:string,order_status:string,order_purchase_timestamp:string",
    }
    assert "In(order_status" in plan and "IsNotNull(price)" in plan
    assert plan.count("Exchange hashpartitioning(order_id") == 2


@pytest.mark.parametrize(
    "name",
    [
        "iqr_price_anomalies",
        "kpi_cube",
        "freight_anomalies_by_state",
        "isolation_scores",
        "linear_forecast",
    ],
)
def test_plan_has_no_cross_join_broadcast_or_non_arrow_udf(spark, hot_shop, name):
    assert not re.search(
        "Cartesian|Broadcast|BatchEvalPython",
        get_executed_plan(all_queries()[name](spark, hot_shop)),
    )
