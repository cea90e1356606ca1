"""Tests for the CSV record loaders, using Python's built-in CSV reader as the reference."""

import re
from collections import Counter

from orderlens.jobs import ingest
from orderlens.plans.loading import queries
from orderlens.plans.streams.queries import stream_csv_ingest
from orderlens.sources.schemas import RECORD_TABLES, SCHEMAS
from orderlens.sources.tables import read_tables
from tests.brute_force import expected_ingest_counts, parse_export_files
from tests.support import assert_same_rows, read_raw_rows


def is_whole(field, bits=64):
    return bool(re.fullmatch(r"[+-]?\d+", field)) and -(2 ** (bits - 1)) <= int(
        field
    ) < 2 ** (bits - 1)


def is_number(field, exponent_pattern=""):
    return bool(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)" + exponent_pattern, field))


def test_item_records_are_cast_or_quarantined(spark, any_shop):
    def build_expected_row(raw_record, fields):
        if len(fields) != 7:
            return *[None] * 7, "field_count", raw_record
        if not (
            is_whole(fields[1] or "0")
            and is_number(fields[5] or "0")
            and is_number(fields[6] or "0")
        ):
            return *[None] * 7, "bad_number", raw_record
        field_types = [str, int, str, str, str, float, float]
        return (
            *(
                field and field_type(field)
                for field, field_type in zip(fields, field_types)
            ),
            None,
            None,
        )

    expected = [
        (drop_no, *build_expected_row(*record))
        for (drop_no, table), records in parse_export_files(any_shop).items()
        for record in records
        if table == "order_items"
    ]
    assert_same_rows(queries.load_item_records(spark, any_shop), expected)


def test_review_text_is_preserved(spark, any_shop):
    expected = [
        (drop_no, *fields[:2], fields[2] and int(fields[2]), *fields[3:])
        for (drop_no, table), records in parse_export_files(any_shop).items()
        for _, fields in records
        if table == "order_reviews"
        and len(fields) == 7
        and is_whole(fields[2] or "0", bits=32)
    ]
    assert_same_rows(queries.load_review_records(spark, any_shop), expected)


def test_type_inference_considers_every_value_in_column(spark, any_shop):
    expected = []
    for (drop_no, table), records in parse_export_files(any_shop).items():
        for index, name in enumerate(SCHEMAS[table].names):
            cells = [
                fields[index]
                for _, fields in records
                if len(fields) == len(SCHEMAS[table])
            ]
            values = [cell for cell in cells if cell is not None]
            if values and values == cells and all(map(is_whole, values)):
                inferred = "bigint"
            else:
                inferred = (
                    "double"
                    if all(is_number(value, r"([eE][+-]?\d+)?") for value in values)
                    else "string"
                )
            expected.append(
                (
                    drop_no,
                    table,
                    index + 1,
                    name,
                    len(values),
                    cells.count(None),
                    inferred,
                )
            )
    assert_same_rows(queries.infer_csv_types(spark, any_shop), expected)


def test_reload_keeps_latest_snapshot_of_each_table(spark, any_shop):
    files, expected = parse_export_files(any_shop), []
    for drop_no in {row.drop_no for row in read_raw_rows(any_shop, "csv_records")}:
        for table in RECORD_TABLES:
            source_drop = max(
                (drop for drop, name in files if name == table and drop <= drop_no),
                default=None,
            )
            status = "loaded" if source_drop == drop_no else "skipped"
            expected.append(
                (
                    drop_no,
                    table,
                    status,
                    source_drop,
                    source_drop and len(files[source_drop, table]),
                )
            )
    assert_same_rows(queries.reload_export_drops(spark, any_shop), expected)


def test_reload_keeps_parseable_fields_of_malformed_records(spark, odd_shop, store):
    ingest.load_snapshots(store, read_tables(spark, odd_shop)["csv_records"])
    stored_df = store.read("order_items").filter("order_item_id IN (1, 5)")
    assert_same_rows(
        stored_df,
        [("b", 1, "p", "s", None, None, 1.0), ("b", 5, "p", None, None, None, None)],
    )


def test_streaming_ingest_counts_stored_records(spark, any_shop):
    assert_same_rows(
        stream_csv_ingest(spark, any_shop), expected_ingest_counts(any_shop)
    )


def test_changes_are_counted_against_previous_snapshot_of_table(spark, any_shop):
    files = {
        file: Counter(tuple(fields) for _, fields in records)
        for file, records in parse_export_files(any_shop).items()
    }
    expected = []
    for (drop_no, table), current in files.items():
        previous_drop = max(
            (drop for drop, name in files if name == table and drop < drop_no),
            default=None,
        )
        previous = files.get((previous_drop, table), Counter())
        counts = (
            rows.total()
            for rows in (
                current,
                current & previous,
                current - previous,
                previous - current,
            )
        )
        expected.append((drop_no, table, previous_drop, *counts))
    assert_same_rows(queries.export_drop_changes(spark, any_shop), expected)
