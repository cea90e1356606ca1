"""Queries that apply ``order_updates`` to the tables built from the initial export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import FACT_TABLE, clean, stages, update
from orderlens.operators.updates import get_latest_versions, restate_months
from orderlens.session import run_concurrently
from orderlens.settings import CleanSettings
from orderlens.sources.schemas import CATEGORY, PURCHASE_TIME, STATE
from orderlens.sources.store import Store
from orderlens.sources.tables import read_tables


def upsert_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed and late-arriving orders, then return all stored orders with their versions."""
    store = Store.temporary(spark)
    tables = read_tables(spark, data_dir)
    update.write_orders(store, tables["shop_orders"])
    update.merge_orders(store, tables["order_updates"])
    return store.read(update.ORDER_TABLE).select(
        *tables["shop_orders"].columns, "update_id", "changed_at"
    )


def refresh_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an incremental refresh that rebuilds only the rows of updated orders."""
    store = Store.temporary(spark)
    tables = read_tables(spark, data_dir)
    clean.store_facts(store, tables, CleanSettings(by_month=True))
    update.refresh_facts(store, tables, get_latest_versions(tables["order_updates"]))
    return store.read(FACT_TABLE).select(
        "order_id",
        "order_item_id",
        "order_status",
        PURCHASE_TIME,
        "price",
        "freight_value",
        "total_payment",
        STATE,
        CATEGORY,
        "revenue",
        "year_month",
        "price_outlier",
    )


def rerun_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to a stored run and return the orders that enter, leave or stay on the anomaly list."""
    store = Store.temporary(spark)
    tables = read_tables(spark, data_dir)
    source_table_names = (
        "shop_orders",
        "order_items",
        "order_payments",
        "customers",
        "products",
        "category_translation",
    )
    run_concurrently(
        spark,
        *(partial(store.write, name, tables[name]) for name in source_table_names)
    )
    stages.run_stages(store, start_at="clean")
    return update.renew(store, tables["order_updates"])


def restate_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate previously reported monthly revenue to account for late-arriving and changed orders."""
    tables = read_tables(spark, data_dir)
    return restate_months(tables, tables["order_updates"])
