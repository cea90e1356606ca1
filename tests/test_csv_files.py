import csv
import random
import re

import pytest
from pyspark.sql.types import StructType

from orderlens.jobs import ingest
from orderlens.operators.validation import ValidationRules, validate_records
from orderlens.sources import csv_records
from orderlens.sources.csv_records import MalformedFileError, read_csv_records
from tests.support import assert_same_rows, get_executed_plan

# Synthetic field values that commonly break CSV parsers.
EDGE_CASE_FIELDS = [
    "plain",
    "a,b",
    '"',
    '""',
    'say "hi"',
    " pad ",
    "back\\",
    '\\"',
    "\n",
    'x\n\n"y",\nz"',
    "#",
    "é😀",
    "NA",
]


@pytest.fixture(params=["23", "128m"], ids=["tiny blocks", "whole files"])
def any_blocks(request, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": request.param,
            "spark.sql.files.maxPartitionNum": "8",
        }
    )


def read_rows(spark, path):
    """Return the valid records as rows of strings, and the rejected records as (reason, text) pairs."""
    columns, records = read_csv_records(spark, str(path))
    string_schema = StructType.fromDDL(", ".join(f"{name} string" for name in columns))
    validated_rows = validate_records(records, columns, string_schema).collect()
    rejected_rows = sorted(
        (row.reject_reason, row.record_text)
        for row in validated_rows
        if row.reject_reason
    )
    return [row.row for row in validated_rows if not row.reject_reason], rejected_rows


def read_with_python_csv(path):
    with path.open(encoding="utf-8-sig", newline="") as file:
        _, *rows = filter(None, csv.reader(file))
    return [[None if field in ("", "NA") else field for field in row] for row in rows]


def brute_force_split_records(lines, max_lines):
    """Split lines into records with Python's csv reader. On a parse error, emit one line and resume at the next."""
    records, start = [], 0
    while start < len(lines):
        reader = csv.reader(
            (line + "\n" for line in lines[start : start + max_lines]), strict=True
        )
        try:
            next(reader)
            lines_consumed = reader.line_num
        except csv.Error:
            lines_consumed = 1
        records.append("\n".join(lines[start : start + lines_consumed]))
        start += lines_consumed
    return [record for record in records if record]


def write_csv_file(path, rows, line_ending="\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_ending).writerows(
            [["id", "title", "body"], *rows]
        )


def test_export_round_trips_and_overwrites_previous_export(spark, store):
    rows = [
        (text, i * 0.1 + 1e-9)
        for i, text in enumerate([*EDGE_CASE_FIELDS, "a\r\nb", "\r", None])
    ]
    store.write(
        "notes",
        spark.createDataFrame([*rows, ("", None)], "text string, amount double"),
    )
    store.export("notes")
    store.export("notes")
    assert_same_rows(store.read_export("notes"), [*rows, (None, None)], tolerance=0)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_stay_intact_across_block_boundaries(
    spark, tmp_path, any_blocks, ending
):
    rng = random.Random(7)
    rows = [(str(i), *rng.choices(EDGE_CASE_FIELDS, k=2)) for i in range(400)]
    rows[150] = ("150", "longer than several blocks", "line\n" * 600)
    paths = [tmp_path / "notes" / name for name in ("a.csv", "b.csv")]
    write_csv_file(paths[0], rows[:300], ending)
    write_csv_file(paths[1], rows[300:], ending)
    valid_rows, rejected_rows = read_rows(spark, tmp_path / "notes")
    assert (len(valid_rows), valid_rows[0].__fields__, rejected_rows) == (
        400,
        ["id", "title", "body"],
        [],
    )
    assert_same_rows(
        valid_rows, [row for path in paths for row in read_with_python_csv(path)]
    )


@pytest.mark.parametrize(
    "text",
    [
        'a,b,c\n1,"x\ry",z\n2,long enough,for two blocks\n',
        'a,b,c\r\n1,"a field of two\r\nlines",z\r\n2,"x\r","y"\r\n',
        "\n" * 30 + "a,b,c\n1,2,3\n\n4,5,6",
        'a,b,c\n1,disk 5",x\n2,tape,x\n3,disk 8",x\n',
    ],
    ids=["carriage return", "CRLF in a field", "blank lines first", "stray quotes"],
)
def test_records_match_python_csv_reader(spark, tmp_path, any_blocks, text):
    (tmp_path / "notes.csv").write_bytes(text.encode())
    valid_rows, rejected_rows = read_rows(spark, tmp_path / "notes.csv")
    assert_same_rows(valid_rows, read_with_python_csv(tmp_path / "notes.csv"))
    assert not rejected_rows


def test_unclosed_quote_rejects_only_affected_record(spark, tmp_path, any_blocks):
    (tmp_path / "notes.csv").write_text(
        'a,b\n1,"open\n2,two\n3,"three"\n4,"open again\n5,five\n6,six,surplus\n'
    )
    valid_rows, rejected_rows = read_rows(spark, tmp_path / "notes.csv")
    assert_same_rows(valid_rows, [("2", "two"), ("3", "three"), ("5", "five")])
    assert rejected_rows == [
        ("bad_quotes", '1,"open'),
        ("bad_quotes", '4,"open again'),
        ("field_count", "6,six,surplus"),
    ]


@pytest.mark.parametrize("max_lines", [3, 9, 1000])
def test_record_splitting_matches_brute_force_on_random_quoting(
    spark, tmp_path, any_blocks, monkeypatch, max_lines
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", max_lines)
    # Synthetic lines that open, close or continue a quoted field, or have malformed quoting.
    candidate_lines = [
        '"',
        '1,"',
        '1,"x',
        'x"',
        'x",2',
        'a","b',
        '"a","b"',
        '"a"b',
        '""',
        "",
        *["plain,line"] * 8,
    ]
    lines = random.Random(max_lines).choices(candidate_lines, k=1500)
    (tmp_path / "mess.csv").write_text("\n".join(lines))
    records = read_csv_records(
        spark, str(tmp_path / "mess.csv"), ["one", "two"]
    ).records
    assert sorted(row.record_text for row in records.collect()) == sorted(
        brute_force_split_records(lines, max_lines)
    )


def test_large_file_without_multiline_fields_avoids_shuffle(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rows = [(str(i), 'a "b", c', "d") for i in range(200)]
    write_csv_file(tmp_path / "notes.csv", rows)
    records = read_csv_records(spark, str(tmp_path / "notes.csv")).records
    assert records.rdd.getNumPartitions() > 5
    assert not re.search("Exchange|Arrow", get_executed_plan(records))
    assert_same_rows(read_rows(spark, tmp_path / "notes.csv")[0], rows)


def test_shuffles_only_records_crossing_block_boundaries(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.maxPartitionNum": "2",
        }
    )
    rows = [(str(i), "three\nshort\nlines", "x") for i in range(1000)]
    materialized_dfs = []
    write_csv_file(tmp_path / "notes.csv", rows)
    monkeypatch.setattr(
        csv_records, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    assert_same_rows(read_rows(spark, tmp_path / "notes.csv")[0], rows)
    assert 10 < materialized_dfs[0].filter("began_in IS NOT NULL").count() < 30


def test_unnamed_columns_get_positional_names(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(',"id",\n0,a,b\n')
    assert read_csv_records(spark, str(tmp_path)).columns == [
        "column_1",
        "id",
        "column_3",
    ]


def test_applies_declared_types_and_infers_undeclared_types(spark):
    record_texts = [
        "01000,3.0,1,1,1e3,1",
        "02000,NA,-2,NA,2,x",
        "03000,tbd,1,1,1,1",
        ",1,1,1,1,1",
        "04000,12,50,1,1,1,1",
    ]
    validated_df = validate_records(
        spark.createDataFrame(zip(record_texts), "record_text string"),
        ["zip", "photos", "whole", "gappy", "a.b", "fields"],
        StructType.fromDDL("zip string, photos int, absent int"),
        ValidationRules(required=["zip"]),
    )
    valid_df = validated_df.filter("reject_reason IS NULL").select("row.*")
    assert [data_type for _, data_type in valid_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert_same_rows(
        valid_df,
        [("01000", 3, 1, 1.0, 1000.0, "1"), ("02000", None, -2, None, 2.0, "x")],
    )
    assert [row.reject_reason for row in validated_df.collect()[2:]] == [
        "bad_number",
        "no_key",
        "field_count",
    ]


def test_raises_on_mismatched_headers_across_files(spark, tmp_path, any_blocks):
    (tmp_path / "a.csv").write_text('price,freight,note\n10,1,"two\nlines"\n')
    (tmp_path / "b.csv").write_text("freight,price,note\n1,10,one line\n")
    with pytest.raises(MalformedFileError, match="header of .*b.csv"):
        read_csv_records(spark, str(tmp_path))


def test_quarantine_contains_only_bad_records_from_latest_load(store, tmp_path):
    entry = ingest.ManifestEntry(
        "items",
        "items.csv",
        StructType.fromDDL("id string, price double, freight double"),
    )
    (tmp_path / "items.csv").write_text(
        "id,price,freight\no1,9.5,1\no2,12,50,3.10\no3,tbd,1\n"
    )
    ingest.load_export(store, str(tmp_path), entry)
    assert_same_rows(store.read("items"), [("o1", 9.5, 1.0)])
    expected = [
        ("items", "field_count", "o2,12,50,3.10"),
        ("items", "bad_number", "o3,tbd,1"),
    ]
    assert_same_rows(
        ingest.quarantined_records(store, ["items", "never_loaded"]), expected
    )
    (tmp_path / "items.csv").write_text("id,price,freight\no2,12.50,3.10\n")
    ingest.load_export(store, str(tmp_path), entry)
    assert ingest.quarantined_records(store, ["items"]).isEmpty()


def test_failed_load_reports_file_name_and_preserves_existing_table(store, tmp_path):
    entry = ingest.ManifestEntry(
        "items", "items.csv", refuse_malformed=True, pad_short=True
    )
    (tmp_path / "items.csv").write_text("id,note\no1,fine\no2\n")
    ingest.load_export(store, str(tmp_path), entry)
    (tmp_path / "items.csv").write_text("id,note\no3,fine\no4,one,too many\n")
    with pytest.raises(MalformedFileError, match="items.csv") as exc_info:
        ingest.load_export(store, str(tmp_path), entry)
    assert exc_info.value.bad_records == 1
    assert_same_rows(store.read("items"), [("o1", "fine"), ("o2", None)])
