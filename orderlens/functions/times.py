"""Helpers for timezone-naive timestamps and calendar months. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    lit,
    make_dt_interval,
    substring,
    to_json,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from orderlens.functions.numbers import as_column
from orderlens.settings import TIME_FORMAT

# Matches exactly yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because the calendar has no year 0.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_SECONDS_PER_DAY = 86_400


def parse_time(text: Column | str, time_format: str = TIME_FORMAT) -> Column:
    """Parse a timestamp strictly using ``time_format``, a Spark datetime pattern. Return null for invalid input."""
    text = as_column(text)
    if time_format == TIME_FORMAT:
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # Parse as UTC to avoid DST gaps. Spark's parser tolerates some format deviations; a round trip detects them.
    instant = try_to_timestamp(concat(text, lit("|Z")), lit(f"{time_format}|X"))
    since_epoch = make_dt_interval(
        secs=lit("0.000001").cast("decimal(7, 6)")
    ) * unix_micros(instant)
    parsed = lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    formatted = to_json(array(parsed), {"timestampNTZFormat": time_format})
    return when(
        (formatted == to_json(array(text))) & year(parsed).between(1, 9999), parsed
    )


def month_key(timestamp: Column | str) -> Column:
    """Return the ``yyyy-MM`` key of a timestamp or date. Keys sort chronologically."""
    return substring(as_column(timestamp).cast("date").cast("string"), 1, 7)


def month_after(year_month: Column) -> Column:
    """Return the key of the next calendar month."""
    return month_key(add_months(year_month.try_cast("date"), 1))


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days between two timezone-naive timestamps, ignoring daylight saving time."""
    return (end - start).cast("long") / _SECONDS_PER_DAY
