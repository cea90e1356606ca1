"""Compact binary encoding of string ids to reduce shuffle size.

Spark's default shuffle codec only compresses repeated sequences, so each hex digit of a random id costs a full byte.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, lower, substr, unhex, when

from orderlens.functions.numbers import as_column

_HEX_ID_PATTERN = r"\A[0-9a-f]{32}\z"
_PACKED_BYTES = 16

# This prefix makes all other ids longer than a packed hex id, so the two cannot collide. It compresses well.
_NON_HEX_PREFIX = bytes(_PACKED_BYTES + 1)


def pack_id(text: Column | str) -> Column:
    """Encode any string as binary without collisions. An id of 32 lowercase hex digits is packed into 16 bytes."""
    text = as_column(text)
    return when(text.rlike(_HEX_ID_PATTERN), unhex(text)).otherwise(
        concat(lit(_NON_HEX_PREFIX), text.cast("binary"))
    )


def unpack_id(packed: Column | str) -> Column:
    """Decode the output of :func:`pack_id` back to the original string."""
    non_hex_id = substr(packed, lit(len(_NON_HEX_PREFIX) + 1)).cast("string")
    return when(length(packed) == _PACKED_BYTES, lower(F.hex(packed))).otherwise(
        non_hex_id
    )
