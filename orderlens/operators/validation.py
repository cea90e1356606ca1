"""Validate the records of a CSV export against its columns and cast their fields to the column types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, lit, size, struct, when
from pyspark.sql.types import DataType, StringType, StructType

from orderlens.functions.csv_text import (
    cast_leniently,
    cast_strictly,
    inferred_type,
    is_well_quoted,
    null_if_missing,
    split_record,
    unquote,
)


@dataclass(frozen=True, kw_only=True)
class ValidationRules:
    """Rules that a valid record must satisfy.

    ``required`` columns must be non-null. With ``plain_numbers``, numbers with spaces or exponents are rejected.
    With ``pad_short``, missing trailing fields are padded with nulls instead of making the record malformed.
    """

    required: Sequence[str] = ()
    plain_numbers: bool = False
    pad_short: bool = False


def validate_records(
    records: DataFrame,
    columns: Sequence[str],
    schema: StructType | None = None,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Parse each ``record_text`` into a typed ``row`` and add a ``reject_reason``, which is null for valid records.

    The reason is the first failed check among ``bad_quotes``, ``field_count``, ``bad_number`` and ``no_key``.
    Missing-value markers become null. Columns absent from ``schema`` are inferred as the narrowest type that
    fits their values across all records that pass the quoting and field count checks.
    """
    record_text = col("record_text")
    field_count = size("fields")
    has_valid_field_count = (
        field_count <= len(columns) if rules.pad_short else field_count == len(columns)
    )
    reason = when(~is_well_quoted(record_text), "bad_quotes").when(
        ~has_valid_field_count, "field_count"
    )
    aliases = {name: f"field_{index}" for index, name in enumerate(columns)}
    field_exprs = {
        alias: null_if_missing(unquote(get("fields", index)))
        for index, alias in enumerate(aliases.values())
    }
    # The explode blocks predicate pushdown, which would otherwise split the record again for each column.
    parsed = records.withColumn(
        "fields", explode(array(split_record(record_text)))
    ).withColumns(field_exprs)
    raw_values = {name: col(alias) for name, alias in aliases.items()}
    types = _resolve_column_types(parsed.filter(reason.isNull()), raw_values, schema)
    cast = cast_strictly if rules.plain_numbers else cast_leniently
    typed_values = {
        name: cast(value, types[name])
        for name, value in raw_values.items()
        if types[name] != StringType()
    }
    for name, value in typed_values.items():
        reason = reason.when(
            raw_values[name].isNotNull() & value.isNull(), "bad_number"
        )
    for name in rules.required:
        reason = reason.when(raw_values.get(name, lit(None)).isNull(), "no_key")
    row = struct(
        *(value.alias(name) for name, value in (raw_values | typed_values).items())
    )
    return parsed.select(
        *records.columns, row.alias("row"), reason.alias("reject_reason")
    )


def _resolve_column_types(
    well_formed: DataFrame, raw_values: dict[str, Column], schema: StructType | None
) -> dict[str, DataType]:
    types = {field.name: field.dataType for field in schema or ()}
    if undeclared := [name for name in raw_values if name not in types]:
        inferred = well_formed.agg(
            *(inferred_type(raw_values[name]) for name in undeclared)
        ).first()
        types |= dict(zip(undeclared, map(DataType.fromDDL, inferred)))
    return types
