"""Queries that load the unparsed exports in ``csv_records``."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import ingest
from orderlens.operators.frames import union_by_name
from orderlens.operators.records import diff_export_drops, infer_record_types
from orderlens.sources.store import Store
from orderlens.sources.tables import read_tables


def reload_export_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export drops in order and report each table's current drop and row count after each load."""
    return ingest.load_snapshots(
        Store.temporary(spark), read_tables(spark, data_dir)["csv_records"]
    )


def load_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order item records, casting valid ones and quarantining the rest with their reject reason and raw text."""
    records = read_tables(spark, data_dir)["csv_records"]
    return union_by_name(
        ingest.load_records(Store.temporary(spark), records, "order_items")
    ).drop("record_id")


def load_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review records that match the schema, preserving their free text verbatim."""
    records = read_tables(spark, data_dir)["csv_records"]
    accepted, _ = ingest.load_records(Store.temporary(spark), records, "order_reviews")
    return accepted


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file to reveal schema drift between drops."""
    return infer_record_types(read_tables(spark, data_dir)["csv_records"])


def export_drop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records added and removed by each drop, since a reload overwrites the table and keeps no history."""
    return diff_export_drops(read_tables(spark, data_dir)["csv_records"])
