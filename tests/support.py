"""Test helpers for writing small tables, running SQL definitions, and comparing rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.plans.catalog import sql_definition
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.store import Store


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence]
) -> None:
    """Atomically append one Parquet file to a table, so a running stream never reads a partial file."""
    schema = to_arrow_schema(SCHEMAS[table])
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write every raw table. Tables missing from `rows_by_table` are written empty."""
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def read_raw_rows(data_dir: str, table: str) -> list[Row]:
    return [
        Row(**record)
        for record in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            conn.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def run_sql_definition(data_dir: str, definition: str) -> list[Row]:
    """Run one of the library's SQL definitions and return its rows."""
    columns, rows = run_sql(data_dir, sql_definition(definition))
    return [Row(**dict(zip(columns, row))) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative or absolute tolerance."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> list:
            return [
                (
                    value is None,
                    float(f"{value:.9g}") if isinstance(value, float) else value,
                )
                for value in row
            ]

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(store: Store, table: str, partition: str = "") -> set[Path]:
    """Return the Parquet files of a stored table or one partition. File names change on every write."""
    files = set(Path(store.table_path(table), partition).rglob("*.parquet"))
    assert files
    return files
