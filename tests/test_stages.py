"""End-to-end tests of the pipeline and its CLI, from CSV files to result tables."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, replace, when

from orderlens import cli
from orderlens.functions.csv_text import NULL_MARKERS
from orderlens.jobs import (
    ANOMALY_TABLE,
    FACT_TABLE,
    FORECAST_TABLE,
    METRICS_TABLE,
    clean,
    dashboard,
    ingest,
    stages,
)
from orderlens.plans.catalog import all_queries
from orderlens.settings import LINEAR_REGRESSION, CleanSettings
from orderlens.sources.schemas import ARCHIVE_SCHEMAS, ORDER_TIMES, STATE
from orderlens.sources.scratch import get_shared_folder
from orderlens.sources.store import Store
from orderlens.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_sql_definition,
    read_raw_rows,
)

RESULT_TABLES = (FACT_TABLE, ANOMALY_TABLE, FORECAST_TABLE, METRICS_TABLE)


def write_archive(data_dir: str, archive_dir: Path, tables=ARCHIVE_SCHEMAS) -> str:
    archive_dir.mkdir(exist_ok=True)
    for table in tables:
        with (archive_dir / f"{table}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file, lineterminator="\n").writerows(
                [ARCHIVE_SCHEMAS[table].names, *read_raw_rows(data_dir, table)]
            )
    return str(archive_dir)


def normalize_missing_values(rows: list) -> list[list]:
    return [
        [None if str(cell) in ("", *NULL_MARKERS) else cell for cell in row]
        for row in rows
    ]


def write_json_file(path: Path, content: dict) -> str:
    path.write_text(json.dumps(content))
    return str(path)


@pytest.fixture(scope="module")
def archive(sample_shop, tmp_path_factory):
    return write_archive(sample_shop, tmp_path_factory.mktemp("archive"))


@pytest.fixture(scope="module")
def finished(spark, archive, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("finished"))
    cli.main(["run", "--archive", archive, "--output", output_dir])
    return Store(spark, output_dir)


def test_ingest_only_normalizes_missing_values(odd_shop, store, tmp_path):
    report = ingest.run(store, write_archive(odd_shop, tmp_path / "archive"))
    expected = {
        table: normalize_missing_values(read_raw_rows(odd_shop, table))
        for table in ARCHIVE_SCHEMAS
    }
    counts = [
        (table, "loaded", len(rows), sum(row.count(None) for row in rows))
        for table, rows in expected.items()
    ]
    assert_same_rows(report, counts)
    for table, schema in ARCHIVE_SCHEMAS.items():
        assert store.read(table).schema == schema
        assert_same_rows(store.read(table), expected[table], tolerance=0)


def test_ingest_overwrites_tables_and_skips_missing_files(
    odd_shop, empty_shop, store, tmp_path
):
    ingest.run(
        store, write_archive(odd_shop, tmp_path / "first", ["sellers", "products"])
    )
    report = ingest.run(
        store, write_archive(empty_shop, tmp_path / "second", ["products"])
    )
    assert_same_rows(
        report.filter(col("table_name").isin("sellers", "products", "customers")).drop(
            "null_cells"
        ),
        [
            ("sellers", "skipped", 3),
            ("products", "loaded", 0),
            ("customers", "skipped", None),
        ],
    )


def test_manifest_overrides_file_names_and_adds_tables(store, tmp_path):
    (tmp_path / "vendors.csv").write_text(
        "seller_id,seller_zip_code_prefix\ns1,01000\n"
    )
    manifest = write_json_file(
        tmp_path / "manifest.json", {"sellers": "vendors.csv", "extra": "vendors.csv"}
    )
    cli.main(
        [
            "ingest",
            "--archive",
            str(tmp_path),
            "--output",
            store.root,
            "--manifest",
            manifest,
        ]
    )
    assert [tuple(store.read(table).first()) for table in ("sellers", "extra")] == [
        ("s1", "01000"),
        ("s1", 1000),
    ]


def test_run_stores_and_exports_consistent_results(sample_shop, finished):
    assert_same_rows(
        finished.read(FACT_TABLE),
        normalize_missing_values(run_sql_definition(sample_shop, "fact_orders")),
    )
    for table in RESULT_TABLES:
        assert_same_rows(
            finished.read_export(table), finished.read(table).collect(), tolerance=0
        )
    months = dashboard.monthly_overview(finished).orderBy("year_month").collect()
    assert [row.series_type for row in months] == [None] * 3 + ["actual"] * (
        len(months) - 6
    ) + ["forecast"] * 3
    assert all(row.iqr_count <= row.anomaly_count <= row.item_count for row in months)
    assert all(
        row.series_revenue == row.revenue
        for row in months
        if row.series_type == "actual"
    )
    assert sum(row.iqr_count for row in months) == len(
        run_sql_definition(sample_shop, "iqr_price_anomalies")
    )
    assert {row.best_model for row in months} == {
        dashboard.model_ranking(finished).first().model
    }


def test_run_resumes_after_write_failure_without_archive(
    archive, finished, store, monkeypatch
):
    build = clean.build_fact_orders
    error_col = when(col("price_outlier"), raise_error("disk full")).otherwise(False)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            clean,
            "build_fact_orders",
            lambda *args: build(*args).withColumn("price_outlier", error_col),
        )
        stages.run_stages(store, archive)
    assert not any(map(store.has, RESULT_TABLES))
    item_files = list_data_files(store, "order_items")

    cli.main(["resume", "--output", store.root])
    baseline_progress = stages.read_progress(finished).collect()
    expected = [
        (*row[:2], 1 if row.stage == "ingest" else 2, row.input_rows)
        for row in baseline_progress
    ]
    assert_same_rows(stages.resume_stages(store).drop("seconds"), expected)
    assert list_data_files(store, "order_items") == item_files
    for table in RESULT_TABLES:
        assert_same_rows(store.read(table), finished.read(table).collect(), tolerance=0)


def test_clean_stage_write_failure_preserves_existing_fact_table(finished, monkeypatch):
    facts_before = finished.read(FACT_TABLE).collect()
    build = clean.build_fact_orders
    error_col = when(col("price_outlier"), raise_error("disk full")).otherwise(False)
    monkeypatch.setattr(
        clean,
        "build_fact_orders",
        lambda *args: build(*args).withColumn("price_outlier", error_col),
    )
    scratch_dir = Path(get_shared_folder(finished.spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    with pytest.raises(Exception, match="disk full"):
        clean.run(finished)
    assert_same_rows(finished.read(FACT_TABLE), facts_before, tolerance=0)
    assert set(scratch_dir.iterdir()) <= paths_before


def test_custom_time_format_produces_same_facts_once_configured(
    spark, sample_shop, store, caplog
):
    tables = read_tables(spark, sample_shop)
    iso_time_cols = {name: replace(name, lit(" "), lit("T")) for name in ORDER_TIMES}
    iso_tables = tables.replacing(
        shop_orders=tables["shop_orders"].withColumns(iso_time_cols)
    )
    assert clean.run(store, tables=iso_tables).fact_rows == 0
    assert "No purchase time is written as yyyy-MM-dd HH:mm:ss" in caplog.text
    counts = clean.run(
        store, CleanSettings(time_format="yyyy-MM-dd'T'HH:mm:ss"), iso_tables
    )
    (audit,) = run_sql_definition(sample_shop, "cleaning_row_audit")
    assert (counts.joined_rows, counts.fact_rows) == (
        audit.joined_rows,
        audit.fact_rows,
    )
    assert_same_rows(
        store.read(FACT_TABLE), run_sql_definition(sample_shop, "fact_orders")
    )


def test_queries_read_ingested_tables(spark, sample_shop, finished):
    monthly_df = all_queries()["monthly_revenue"](spark, finished.root)
    assert_same_rows(monthly_df, run_sql_definition(sample_shop, "monthly_revenue"))


def test_rerunning_individual_stages_is_idempotent(finished, tmp_path):
    before = {table: finished.read(table).collect() for table in RESULT_TABLES}
    settings = write_json_file(
        tmp_path / "settings.json",
        {"forecast": {"horizon": 5, "models": [LINEAR_REGRESSION]}},
    )
    cli.main(
        ["forecast", "--output", finished.root, "--by", STATE, "--settings", settings]
    )
    counts_df = (
        dashboard.forecast_chart(finished)
        .filter("line_name = 'forecast'")
        .groupBy(STATE)
        .count()
    )
    assert {row["count"] for row in counts_df.collect()} == {6}

    for stage in ("clean", "anomaly", "forecast"):
        cli.main([stage, "--output", finished.root])
    for table in RESULT_TABLES:
        assert_same_rows(finished.read_export(table), before[table], tolerance=0)


@pytest.mark.parametrize("report", cli.REPORTS)
def test_every_report_prints_rows(finished, capsys, report):
    cli.main(["report", report, "--output", finished.root])
    assert capsys.readouterr().out.count("\n|") > 1


def test_report_for_unknown_state_prints_no_rows(finished, capsys):
    cli.main(["report", "categories", "--output", finished.root, "--state", "nowhere"])
    assert capsys.readouterr().out.count("\n|") == 1


def test_queries_are_listed_and_run_by_name(odd_shop, store, capsys):
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    cli.main(["query", "monthly_revenue", "--data", odd_shop, "--output", store.root])
    assert_same_rows(
        store.read("monthly_revenue"), run_sql_definition(odd_shop, "monthly_revenue")
    )


@pytest.mark.parametrize(
    "content",
    [{"forecast": {"horizon": 0}}, {"forecast": {"horizn": 3}}, {"forcast": {}}],
)
def test_invalid_settings_fail_fast(tmp_path, content):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "forecast",
                "--output",
                str(tmp_path),
                "--settings",
                write_json_file(tmp_path / "settings.json", content),
            ]
        )


@pytest.mark.parametrize(
    ("command", "missing"),
    [("anomaly", FACT_TABLE), ("run", "archive"), ("resume", "archive")],
)
def test_command_exits_with_error_naming_missing_input(store, command, missing):
    with pytest.raises(SystemExit, match=missing):
        cli.main([command, "--output", store.root])
