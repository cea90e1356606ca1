"""Column expressions for parsing raw CSV records, null markers and numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

BYTE_ORDER_MARK = "\ufeff"

# Strings that the source systems write for a missing value, in addition to an empty field.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INTEGER_PATTERN = r"\A[+-]?\d++\z"
PLAIN_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
DECIMAL_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Matches one field and its trailing comma. Possessive quantifiers keep matching linear in the input length.
_FIELD_PATTERN = r'\G((?:"[^"]*+")*+[^,]*+),'

# A field is quoted only if it starts with a quote. The closing quote must be followed by a comma or end of record.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD_PATTERN = rf'(?>{_UNCLOSED_FIELD_PATTERN}"|[^",][^,]*+|)'


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and exact null marker matches with null, leaving other values unchanged."""
    # Use a single literal that Spark constant-folds: one literal per marker would slow query planning on wide tables.
    markers = split(lit(",".join(("", *NULL_MARKERS))), ",")
    return when(~array_contains(markers, text), text)


def is_well_quoted(record: Column) -> Column:
    """Return whether every quoted field is closed, with nothing between its closing quote and the delimiter."""
    return ~record.contains('"') | record.rlike(
        rf"\A(?:{_COMPLETE_FIELD_PATTERN},)*+{_COMPLETE_FIELD_PATTERN}\z"
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether the text consists of complete fields followed by an unclosed quoted field."""
    return text.rlike(rf"\A(?:{_COMPLETE_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z")


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape any doubled quotes inside them."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def cast_strictly(text: Column, data_type: DataType) -> Column:
    """Cast a string, returning null for numbers with whitespace, digit grouping, an exponent or too many digits."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def cast_leniently(text: Column, data_type: DataType) -> Column:
    """Cast a string using Spark's rules, also accepting ``3.0`` as an integer. Return null if the cast fails."""
    if isinstance(data_type, IntegralType):
        text = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    return text.try_cast(data_type)


def inferred_type(text: Column, where: Column | None = None) -> Column:
    """Return an aggregate that infers the narrowest of ``bigint``, ``double`` and ``string`` that fits every value.

    Integer columns containing nulls and columns with no values are inferred as ``double``.
    If ``where`` is given, only matching rows are considered.
    """
    is_integer = when(text.rlike(INTEGER_PATTERN), text.try_cast("long")).isNotNull()
    type_rank = (
        when(is_integer, 1).when(~text.rlike(DECIMAL_NUMBER_PATTERN), 3).otherwise(2)
    )
    max_rank = F.max(type_rank if where is None else when(where, type_rank))
    return (
        when(max_rank == 1, "bigint").when(max_rank == 3, "string").otherwise("double")
    )
