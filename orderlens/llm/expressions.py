"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_sort,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    split,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark has no subexpression elimination in array lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. ``combine`` must be associative, with 0 as its identity.

    The stride doubles on each pass, because appending to an array one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        numbers,
        lambda values: aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
        ),
    )


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant array from one or more numbers, avoiding the JVM call per element that ``lit`` would make."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans are merged, and null text stays null.

    The text is split into characters once, because ``substring`` would rescan it from the start for every span.
    """

    def replace_spans(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(
                slice_text(previous_end, span["start"]),
                lit("["),
                span["kind"],
                lit("]"),
            )
            return when(span["start"] >= previous_end, segment)

        suffix = slice_text(array_max(max_ends), size(characters))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def redact_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            split(text, ""),
            lambda characters: let(
                max_ends, lambda ends: replace_spans(characters, sorted_spans, ends)
            ),
        )

    spans_by_start = array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    return when(size(spans) == 0, text).otherwise(let(spans_by_start, redact_sorted))
