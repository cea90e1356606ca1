"""Ingest stage: load CSV exports into tables, overwriting the previous load."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, when
from pyspark.sql.types import StructType

from orderlens.operators.frames import create_local_df, union_by_name
from orderlens.operators.records import check_records, null_cells, parse_leniently
from orderlens.operators.validation import ValidationRules, validate_records
from orderlens.session import run_concurrently
from orderlens.sources import files
from orderlens.sources.csv_records import MalformedFileError, read_csv_records
from orderlens.sources.schemas import ARCHIVE_SCHEMAS, RECORD_TABLES, SCHEMAS
from orderlens.sources.scratch import cached, scratch_scope
from orderlens.sources.store import Store

log = logging.getLogger(__name__)

LOADED, SKIPPED = "loaded", "skipped"


@dataclass(frozen=True)
class ManifestEntry(ValidationRules):
    """A source CSV file or directory, its target table and its validation rules.

    Columns listed in ``schema`` use the declared types. Other column types are inferred from all their values.
    If ``header_first`` is false, fields are in ``schema`` order, and header rows may appear anywhere or be absent.
    Malformed records are quarantined, unless ``refuse_malformed`` is set, in which case the whole load fails.
    """

    table: str
    file: str
    schema: StructType | None = None
    header_first: bool = True
    refuse_malformed: bool = False


MANIFEST = tuple(
    ManifestEntry(name, f"{name}.csv", schema)
    for name, schema in ARCHIVE_SCHEMAS.items()
)


def run(
    store: Store, archive: str, manifest: Sequence[ManifestEntry] = MANIFEST
) -> DataFrame:
    """Load the exports in an archive directory and return a report on each table after the load.

    A missing file is skipped and its table keeps its existing data. The report's counts are
    null for a table that has never been loaded.
    """

    def load_entry(entry: ManifestEntry) -> DataFrame:
        path = f"{archive}/{entry.file}"
        if not files.exists(store.spark, path):
            log.warning("Skipped %s: there is no %s", entry.table, path)
            return build_table_report(store, entry.table, SKIPPED)
        load_export(store, archive, entry)
        return build_table_report(store, entry.table, LOADED)

    return union_by_name(
        run_concurrently(
            store.spark, *(partial(load_entry, entry) for entry in manifest)
        )
    )


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rejected records from the latest load of ``table``."""
    return f"{table}_quarantine"


@scratch_scope()
def load_export(store: Store, archive: str, export: ManifestEntry) -> None:
    """Overwrite a table with the valid records of its export, and its quarantine table with the rejected ones.

    Quarantined records have ``file``, ``reject_reason`` and ``rejected_text`` columns. The quarantine table is
    only created once a record is rejected. If the load fails, with ``MalformedFileError`` or any other error,
    the table is left unchanged.
    """
    path = f"{archive}/{export.file}"
    quarantine_table = quarantine_table_name(export.table)
    columns, records = read_csv_records(
        store.spark, path, None if export.header_first else export.schema.names
    )
    validated_df = validate_records(records, columns, export.schema, export)
    is_valid = isnull("reject_reason")
    rejected_df = validated_df.filter(~is_valid).select(
        "file", "reject_reason", col("record_text").alias("rejected_text")
    )
    if export.refuse_malformed:
        count, sample_file = rejected_df.agg(F.count("*"), F.min("file")).first()
        if count:
            raise MalformedFileError(
                f"Refused {path}: {count} records are malformed, some in {sample_file}.",
                count,
            )
    observation = Observation()
    observed_df = validated_df.observe(
        observation, F.count("reject_reason").alias("bad")
    )
    store.write(export.table, observed_df.filter(is_valid).select("row.*"))
    log.info("Loaded %s from %s", export.table, path)
    if count := observation.get.get("bad"):
        store.write(quarantine_table, rejected_df)
        log.warning(
            "%d records of %s are malformed and were put in %s",
            count,
            path,
            quarantine_table,
        )
    elif store.has(quarantine_table):
        store.write(quarantine_table, rejected_df.filter(lit(False)))


def quarantined_records(store: Store, tables: Sequence[str]) -> DataFrame:
    """Return each table's latest rejected records as ``rejected_table``, ``reject_reason`` and ``rejected_text``."""
    empty_df = create_local_df(
        store.spark,
        [],
        "rejected_table string, reject_reason string, rejected_text string",
    )
    quarantines = {
        table: quarantine_table_name(table)
        for table in tables
        if store.has(quarantine_table_name(table))
    }
    rejected_dfs = (
        store.read(name).withColumn("rejected_table", lit(table))
        for table, name in quarantines.items()
    )
    return union_by_name([empty_df, *rejected_dfs]).select(empty_df.columns)


def load_snapshots(store: Store, records: DataFrame) -> DataFrame:
    """Load full snapshots in ``drop_no`` order and report the state of every table after each one.

    A snapshot overwrites the tables it contains and leaves the others unchanged. ``source_drop``
    identifies the snapshot that a table's data came from.
    """
    known_table = when(col("table_name").isin(*RECORD_TABLES), col("table_name"))
    tables_by_snapshot = dict(
        records.groupBy("drop_no").agg(collect_set(known_table)).collect()
    )
    latest_loads: dict[str, tuple[int, int]] = {}

    def load_table(drop_no: int, table: str) -> tuple:
        if table not in tables_by_snapshot[drop_no]:
            return drop_no, table, SKIPPED, *latest_loads.get(table, (None, None))
        store.write(
            table, parse_leniently(records.filter(col("drop_no") == drop_no), table)
        )
        latest_loads[table] = drop_no, store.read(table).count()
        return drop_no, table, LOADED, *latest_loads[table]

    report_rows = []
    for drop_no in sorted(tables_by_snapshot):
        report_rows += run_concurrently(
            store.spark,
            *(partial(load_table, drop_no, table) for table in RECORD_TABLES),
        )
    return create_local_df(
        store.spark,
        report_rows,
        "drop_no int, table_name string, status string, source_drop int, row_count bigint",
    )


def load_records(
    store: Store, records: DataFrame, table: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid records to ``table`` as typed rows and rejected ones to ``<table>_quarantine``; return both."""
    quarantine_table = quarantine_table_name(table)
    with cached(check_records(records, table)) as validated_df:
        is_valid = col("reject_reason").isNull()
        valid_df = validated_df.filter(is_valid).select(
            "drop_no", *SCHEMAS[table].names
        )
        rejected_df = validated_df.filter(~is_valid).select(
            "drop_no",
            "record_id",
            "reject_reason",
            col("record_text").alias("rejected_text"),
        )
        run_concurrently(
            store.spark,
            partial(store.write, table, valid_df),
            partial(store.write, quarantine_table, rejected_df),
        )
    return store.read(table), store.read(quarantine_table)


def build_table_report(store: Store, table: str, status: str) -> DataFrame:
    """Return one row with a stored table's row count and null cell count. Both are null if it was never loaded."""
    if not store.has(table):
        schema = "table_name string, status string, row_count bigint, null_cells bigint"
        return create_local_df(store.spark, [(table, status, None, None)], schema)
    table_df = store.read(table)
    return table_df.agg(
        lit(table).alias("table_name"),
        lit(status).alias("status"),
        F.count("*").alias("row_count"),
        null_cells(table_df.columns).alias("null_cells"),
    )
