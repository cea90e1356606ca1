"""Streaming ingestion that routes CSV records to landing tables or a quarantine table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.numbers import total
from orderlens.operators.frames import union_by_name
from orderlens.operators.records import get_data_records, null_cells, fields_to_columns
from orderlens.session import run_concurrently
from orderlens.sources.schemas import RECORD_TABLES, SCHEMAS
from orderlens.sources.scratch import cached
from orderlens.sources.store import Store
from orderlens.streaming.runtime import start

QUARANTINE_TABLE = "quarantined_records"


def landing_table_name(table: str) -> str:
    """Return the name of the landing table that holds a table's streamed records as string columns."""
    return f"landed_{table}"


def start_record_ingest(
    store: Store, records: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends records with the expected field count to their table and quarantines the rest."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            outputs = {
                QUARANTINE_TABLE: batch_df.filter(~col("fits")).select(records.columns)
            }
            for table in RECORD_TABLES:
                valid_df = batch_df.filter(col("fits") & (col("table_name") == table))
                columns = fields_to_columns(table)
                outputs[landing_table_name(table)] = valid_df.withColumns(
                    columns
                ).select("drop_no", *columns)
            append_tasks = (
                partial(store.append_batch, name, df, batch_id)
                for name, df in outputs.items()
            )
            run_concurrently(store.spark, *append_tasks)

    return start(
        store, "record_ingest", get_data_records(records), route_batch, trigger_interval
    )


def build_ingest_report(store: Store) -> DataFrame:
    """Count loaded records, quarantined records and null cells per file drop and table, from the stored rows."""
    quarantined_groups = store.read(QUARANTINE_TABLE).groupBy("drop_no", "table_name")
    count_dfs = [quarantined_groups.agg(count("*").alias("quarantined_rows"))]
    for table in RECORD_TABLES:
        loaded_groups = store.read(landing_table_name(table)).groupBy(
            "drop_no", lit(table).alias("table_name")
        )
        null_count = null_cells(SCHEMAS[table].names)
        count_dfs.append(
            loaded_groups.agg(
                count("*").alias("loaded_rows"), null_count.alias("null_cells")
            )
        )
    sum_exprs = (
        total(name).alias(name)
        for name in ("loaded_rows", "quarantined_rows", "null_cells")
    )
    return union_by_name(count_dfs).groupBy("drop_no", "table_name").agg(*sum_exprs)
