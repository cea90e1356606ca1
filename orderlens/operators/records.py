"""Parsing, schema validation and type inference for raw CSV records stored one per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    get,
    lag,
    least,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from orderlens.functions.csv_text import (
    BYTE_ORDER_MARK,
    cast_leniently,
    cast_strictly,
    inferred_type,
    null_if_missing,
    split_record,
    unquote,
)
from orderlens.functions.numbers import total
from orderlens.sources.schemas import RECORD_TABLES, SCHEMAS


def split_records(
    records: DataFrame, tables: Sequence[str] = RECORD_TABLES
) -> DataFrame:
    """Split the records of the given tables into ``fields`` and add their table's ``column_names``.

    ``is_data`` is false for empty records and for headers at any position in the file.
    ``fits`` is true if the record's field count matches the table's schema.
    """
    headers = map_from_arrays(
        lit(list(tables)), lit([",".join(SCHEMAS[name].names) for name in tables])
    )
    text = col("record_text")
    header = headers[col("table_name")]
    split_df = records.filter(col("table_name").isin(*tables)).withColumns(
        {
            "is_data": ~text.isin(
                lit(""), header, concat(lit(BYTE_ORDER_MARK), header)
            ),
            "fields": split_record(text),
            "column_names": split(header, ","),
        }
    )
    return split_df.withColumn("fits", size("fields") == size("column_names"))


def get_data_records(
    records: DataFrame, tables: Sequence[str] = RECORD_TABLES
) -> DataFrame:
    """Return the output of :func:`split_records`, excluding headers and empty records."""
    return (
        split_records(records, tables).filter("is_data").drop("is_data", "column_names")
    )


def fields_to_columns(table: str) -> dict[str, Column]:
    """Map the table's column names to a split record's fields. Missing values and absent fields become null."""
    names = SCHEMAS[table].names
    return {
        name: null_if_missing(unquote(get("fields", index)))
        for index, name in enumerate(names)
    }


def parse_leniently(records: DataFrame, table: str) -> DataFrame:
    """Parse a table's data records into typed rows. Extra fields are dropped and invalid numbers become null."""
    untyped_df = get_data_records(records, [table]).withColumns(
        fields_to_columns(table)
    )
    return untyped_df.select(
        *(cast_leniently(col(f.name), f.dataType).alias(f.name) for f in SCHEMAS[table])
    )


def check_records(records: DataFrame, table: str) -> DataFrame:
    """Validate a table's data records, adding typed columns and a ``reject_reason`` that is null if valid.

    The reason is ``field_count`` for a wrong number of fields, or else ``bad_number`` if a numeric cast fails.
    """
    numeric_cols = {
        field.name: cast_strictly(col(field.name), field.dataType)
        for field in SCHEMAS[table]
        if not isinstance(field.dataType, StringType)
    }
    reason = when(~col("fits"), "field_count")
    for name, parsed in numeric_cols.items():
        reason = reason.when(col(name).isNotNull() & parsed.isNull(), "bad_number")
    untyped_df = get_data_records(records, [table]).withColumns(
        fields_to_columns(table)
    )
    return untyped_df.withColumns({"reject_reason": reason, **numeric_cols}).drop(
        "fields", "fits"
    )


def infer_record_types(records: DataFrame) -> DataFrame:
    """Return the non-null count, null count and inferred type for each column of each file.

    Only data records with the expected field count are used, but files without any are still listed.
    """
    exploded_df = (
        split_records(records)
        .withColumn("fields", when(col("is_data") & col("fits"), col("fields")))
        .select(
            "drop_no",
            "table_name",
            "fields",
            posexplode("column_names").alias("place", "column_name"),
        )
        .withColumn("text", unquote(get("fields", "place")))
        .withColumn("value", null_if_missing(col("text")))
    )
    return exploded_df.groupBy(
        "drop_no", "table_name", (col("place") + 1).alias("column_no"), "column_name"
    ).agg(
        count("value").alias("value_count"),
        (count("text") - count("value")).alias("null_count"),
        inferred_type(col("value"), where=col("text").isNotNull()).alias(
            "inferred_type"
        ),
    )


def diff_export_drops(records: DataFrame) -> DataFrame:
    """Count each file's added, unchanged and removed records since the previous drop that included its table.

    Records are compared by parsed value, so differences in quoting or null markers are ignored.
    An update counts as one removal and one addition. Duplicates are counted individually.
    """
    split_df = split_records(records)
    values = transform("fields", lambda field: null_if_missing(unquote(field)))
    record_counts = split_df.groupBy(
        "table_name", values.alias("values"), "drop_no"
    ).agg(count_if("is_data").alias("copies"))
    record_window = Window.partitionBy("table_name", "values").orderBy("drop_no")
    counts_by_last_seen = (
        record_counts.withColumn(
            "before", lag(struct("drop_no", "copies")).over(record_window)
        )
        .groupBy("table_name", "drop_no", col("before.drop_no").alias("last_seen"))
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(least("copies", "before.copies")).alias("recurring"),
        )
    )
    prior_drops_window = (
        Window.partitionBy("table_name")
        .orderBy("drop_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    file_counts = (
        counts_by_last_seen.withColumn(
            "previous_drop", F.max("drop_no").over(prior_drops_window)
        )
        .groupBy("drop_no", "table_name", "previous_drop")
        .agg(
            total("rows").alias("row_count"),
            total("recurring", where=col("last_seen") == col("previous_drop")).alias(
                "kept_rows"
            ),
        )
    )
    previous_count = zeroifnull(max_by("row_count", "drop_no").over(prior_drops_window))
    unchanged_count = col("kept_rows")
    return file_counts.withColumns(
        {
            "new_rows": col("row_count") - unchanged_count,
            "gone_rows": previous_count - unchanged_count,
        }
    )


def null_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the total null count across ``columns``."""
    return sum(
        (count_if(col(f"`{name}`").isNull()) for name in columns), lit(0).cast("long")
    )
