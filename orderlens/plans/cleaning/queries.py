"""Queries that build the fact table and audit the cleaning step."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import FACT_TABLE, clean
from orderlens.operators import audits, facts
from orderlens.sources.schemas import CATEGORY, PURCHASE_TIME, STATE
from orderlens.sources.store import Store
from orderlens.sources.tables import read_tables


def build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the fact table: one row per sold item, with revenue, date keys and a price outlier flag."""
    store = Store.temporary(spark)
    clean.run(store, tables=read_tables(spark, data_dir, infer_schemas=True))
    return store.read(FACT_TABLE)


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table to CSV and read back its reporting columns."""
    store = Store.temporary(spark)
    clean.store_facts(store, read_tables(spark, data_dir))
    store.export(FACT_TABLE)
    return store.read_export(FACT_TABLE).select(
        "order_id",
        "order_item_id",
        PURCHASE_TIME,
        "order_delivered_customer_date",
        "price",
        "freight_value",
        "total_payment",
        STATE,
        "customer_city",
        CATEGORY,
        "revenue",
        "order_date",
        "year_month",
        "price_outlier",
    )


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per order status, the order timestamps that are missing and those that cleaning sets to null."""
    return audits.audit_order_times(read_tables(spark, data_dir)["shop_orders"])


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total payment per order, including orders excluded from the fact table."""
    return facts.payment_totals(read_tables(spark, data_dir)["order_payments"])


def joined_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the six raw tables without cleaning, so that canceled, undated and empty orders can be inspected."""
    return facts.joined_rows(read_tables(spark, data_dir))


def rejected_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined order rows that cleaning rejects, each with the first rule it fails."""
    tables = read_tables(spark, data_dir)
    return audits.find_rejected_rows(tables["shop_orders"], tables["order_items"])


def cleaning_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts at each stage: raw orders and items, the join, and the fact table."""
    tables = read_tables(spark, data_dir)
    return audits.audit_row_counts(tables["shop_orders"], tables["order_items"])


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, unmatched and hot keys for each foreign key relationship between the raw tables."""
    return audits.audit_foreign_keys(read_tables(spark, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue from duplicate line items in the export, which cleaning does not deduplicate."""
    return audits.repeated_lines(
        facts.build_order_sales(read_tables(spark, data_dir), ["order_item_id"])
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales excluded from category reports for lacking an English category name, with the reason."""
    return audits.find_untranslated_sales(read_tables(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sold order's revenue with its payments as matched, overpaid, underpaid or unpaid."""
    tables = read_tables(spark, data_dir)
    return audits.reconcile_payments(
        facts.build_order_sales(tables), tables["order_payments"]
    )
