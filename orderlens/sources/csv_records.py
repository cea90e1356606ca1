"""Split CSV files of any size into records, processing file blocks in parallel.

Files are read line by line. A quote only opens a quoted field at the start of a field, so a stray one, as in
``disk 5"``, is a literal character. A line with an unclosed quoted field starts a multiline record only if a later
line validly closes it within ``MAX_RECORD_LINES``. Otherwise that line is a single malformed record and adjacent
records are unaffected.

A first pass summarizes each block to find the records that cross block boundaries. Records are then assembled within
each block, and only the fragments of cross-block records are shuffled. The parsing rules are independent of block
boundaries, so the result is the same for any file or block size.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from orderlens.functions.csv_text import (
    BYTE_ORDER_MARK,
    ends_inside_quotes,
    is_well_quoted,
    split_record,
    unquote,
)
from orderlens.sources.scratch import materialize

MAX_RECORD_LINES = 100_000

# A line's effect on a quoted field left open by an earlier line.
_CONTINUES, _CLOSES, _BREAKS = range(3)
_RECORDS_PER_BATCH = 5_000

# Lines before a block's last _BREAKS line cannot affect its end state. From that line on, the aggregate tracks the
# last line that opened a field. A line that could either close or open a field closes it if one is already open.
_BLOCK_SUMMARIES_SQL = f"""
    WITH blocks AS (
        SELECT file, block, min(number) AS first_line, max(number) AS last_line, bool_or(opens) AS opens_fields,
            min_by(text, number) FILTER (WHERE text != '') AS first_text,
            min(number) FILTER (WHERE effect != {_CONTINUES}) AS first_end,
            min(number) FILTER (WHERE effect = {_CLOSES}) AS first_close,
            max(number) FILTER (WHERE effect = {_BREAKS}) AS last_break,
            collect_list(struct(number, opens, effect)) FILTER (WHERE opens OR effect = {_CLOSES}) AS events
        FROM {{lines}}
        GROUP BY file, block
    )
    SELECT file, block, opens_fields, first_text,
        coalesce(first_end, last_line) + 1 - first_line AS head_lines,
        CASE WHEN first_end IS NOT NULL THEN first_end <=> first_close END AS head_closes,
        transform(array(first_line, first_end + 1), start -> last_line + 1 - aggregate(
            sort_array(filter(events, line -> line.number >= greatest(start, last_break))),
            CAST(NULL AS BIGINT),
            (opened, line) -> CASE
                WHEN line.effect = {_CLOSES} AND line.number - opened < {{max_lines}} THEN NULL
                WHEN line.opens THEN line.number
            END
        )) AS tail_lines
    FROM blocks
"""


class MalformedFileError(ValueError):
    """Raised when a file is too malformed to load. ``bad_records`` is the number of invalid records, if any."""

    def __init__(self, message: str, bad_records: int = 0) -> None:
        super().__init__(message)
        self.bad_records = bad_records


class CsvRecords(NamedTuple):
    """Column names, plus each data record's ``file`` and ``record_text`` (without its line ending)."""

    columns: list[str]
    records: DataFrame


def read_csv_records(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> CsvRecords:
    """Read the raw records of a CSV file or directory, dropping blank lines and every occurrence of the header.

    The first non-blank line of each file is its header, and all headers must list the same columns.
    Unnamed columns are named by position. Headers are optional when ``columns`` is given.
    """
    lines = _read_lines(spark, path)
    # Safe to collect: one small row per block, no more than Spark itself holds to plan the scan.
    blocks = sorted(_summarize_blocks(lines).collect())
    blocks_by_file = [
        list(file_blocks) for _, file_blocks in groupby(blocks, attrgetter("file"))
    ]
    columns, headers = (
        (list(columns), {",".join(columns)})
        if columns
        else _resolve_common_header(blocks_by_file, path)
    )
    if any(block.opens_fields for block in blocks):
        lines = _assemble_records(
            lines,
            {
                block_key: boundary
                for file_blocks in blocks_by_file
                for block_key, boundary in _find_cross_block_records(file_blocks)
            },
        )
    records_df = lines.select("file", _strip_line_ending().alias("record_text"))
    non_data_lines = ["", *headers, *(BYTE_ORDER_MARK + header for header in headers)]
    return CsvRecords(
        columns, records_df.filter(~col("record_text").isin(non_data_lines))
    )


def _strip_line_ending() -> Column:
    return expr("if(endswith(text, chr(13)), left(text, length(text) - 1), text)")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's location and ``text``, whether it ``opens`` a quoted field, and its ``effect`` on an open one."""
    text = col("text")
    has_quote = text.contains('"')
    quote_prefixed_text = concat(lit('"'), _strip_line_ending())
    effect = when(
        ~has_quote | ends_inside_quotes(quote_prefixed_text), _CONTINUES
    ).when(is_well_quoted(quote_prefixed_text), _CLOSES)
    return (
        spark.read.schema("text string")
        .text(path, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            text,
            (has_quote & ends_inside_quotes(text)).alias("opens"),
            effect.otherwise(_BREAKS).alias("effect"),
        )
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return one summary row per block, used to resolve headers and records that cross block boundaries.

    ``head_lines`` counts the lines through the first one that would end an open record, and ``head_closes`` is whether
    that line closes it validly. ``tail_lines`` counts from the last line that opens a still unclosed field to the end
    of the block. It holds two values: one if the block starts between records, and one if it starts inside a record.
    """
    # The IDs are consecutive within a block, and only their differences are used.
    numbered_df = lines.withColumns(
        {"number": monotonically_increasing_id(), "text": _strip_line_ending()}
    )
    summaries_df = lines.sparkSession.sql(
        _BLOCK_SUMMARIES_SQL, lines=numbered_df, max_lines=MAX_RECORD_LINES
    )
    header = col("first_text")
    return summaries_df.withColumn(
        "names", when(is_well_quoted(header), transform(split_record(header), unquote))
    )


def _resolve_common_header(
    blocks_by_file: Sequence[Sequence[Row]], path: str
) -> tuple[list[str], set[str]]:
    """Validate that all headers match, and return the column names and the distinct raw header lines."""
    header_blocks = [
        header_block
        for blocks in blocks_by_file
        if (header_block := next((b for b in blocks if b.first_text), None))
    ]
    if not header_blocks:
        raise MalformedFileError(f"{path} has no header.")
    columns = [
        name or f"column_{position}"
        for position, name in enumerate(header_blocks[0].names or (), 1)
    ]
    if not columns or len({name.lower() for name in columns}) < len(columns):
        raise MalformedFileError(
            f"The header of {header_blocks[0].file} is badly quoted or names a column twice."
        )
    for header_block in header_blocks:
        if header_block.names != header_blocks[0].names:
            raise MalformedFileError(
                f"The header of {header_block.file} differs from that of {header_blocks[0].file}."
            )
    return columns, {header_block.first_text for header_block in header_blocks}


def _find_cross_block_records(
    blocks: Sequence[Row],
) -> Iterator[tuple[tuple[str, int], tuple[int, int | None, int | None]]]:
    """Yield ``(file, block)`` and boundary info for each block of one file that holds part of a cross-block record.

    The boundary info is the number of leading lines that continue an earlier record, the block where that
    record started, and the number of lines after this block needed to complete its own last record.
    """
    lookahead_counts: list[int | None] = [None]
    for block in reversed(blocks[1:]):
        remaining_lines = {True: 0, False: None, None: lookahead_counts[-1]}[
            block.head_closes
        ]
        lookahead_counts.append(
            None if remaining_lines is None else block.head_lines + remaining_lines
        )
    start_block = None
    for block, lines_ahead in zip(blocks, reversed(lookahead_counts)):
        starts_mid_record = start_block is not None
        tail_lines = block.tail_lines[starts_mid_record]
        record_spans_block = starts_mid_record and block.head_closes is None
        tail_continues = (
            not record_spans_block
            and bool(tail_lines and lines_ahead)
            and tail_lines + lines_ahead <= MAX_RECORD_LINES
        )
        if starts_mid_record or tail_continues:
            yield (block.file, block.block), (
                block.head_lines * starts_mid_record,
                start_block,
                lines_ahead if tail_continues else None,
            )
        if not record_spans_block:
            start_block = block.block if tail_continues else None


def _assemble_records(lines: DataFrame, boundaries: dict) -> DataFrame:
    """Assemble lines into records and return the ``file`` and ``text`` of each."""
    broadcast_boundaries = lines.sparkSession.sparkContext.broadcast(boundaries)
    max_lines = MAX_RECORD_LINES
    arrow_types = [pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def iter_fragments(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (file, block), block_rows in groupby(rows, itemgetter(0, 1)):
            continuation_count, start_block, lines_ahead = (
                broadcast_boundaries.value.get((file, block), (0, None, None))
            )
            block_lines = (row[2:] for row in block_rows)
            if continuation_count:
                yield file, block, start_block, b"\n".join(
                    text for text, _, _ in islice(block_lines, continuation_count)
                )
            for text, is_complete in _split_block_into_records(
                block_lines, lines_ahead, max_lines
            ):
                yield file, block, None if is_complete else block, text

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = iter_fragments(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while chunk := list(islice(fragments, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), arrow_types)),
                names=["file", "block", "began_in", "text"],
            )

    binary_lines_df = lines.withColumn("text", col("text").cast("binary"))
    assembled_df = binary_lines_df.mapInArrow(
        assemble, "file string, block long, began_in long, text binary"
    )
    records_df = assembled_df.withColumn("text", col("text").cast("string"))
    if not boundaries:
        return records_df
    records_df = materialize(records_df)
    sorted_fragments = sort_array(collect_list(struct("block", "text")))["text"]
    cross_block_df = (
        records_df.filter(isnotnull("began_in"))
        .groupBy("file", "began_in")
        .agg(array_join(sorted_fragments, "\n"))
    )
    return (
        records_df.filter(isnull("began_in"))
        .select("file", "text")
        .union(cross_block_df.drop("began_in"))
    )


def _split_block_into_records(
    lines: Iterable[tuple[bytes, bool, int]], lines_ahead: int | None, max_lines: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(text, is_complete)`` per record. Only the last can be incomplete, if ``lines_ahead`` more lines end it."""
    buffer: deque[tuple[bytes, bool]] = deque()

    def flush_buffer(max_buffered: int) -> Iterator[tuple[bytes, bool]]:
        """Emit buffered lines as single-line records until the rest start a record and fit in ``max_buffered``."""
        while buffer and (len(buffer) > max_buffered or not buffer[0][1]):
            yield buffer.popleft()[0], True

    for text, opens_field, effect in lines:
        if buffer and effect == _CLOSES:
            yield b"\n".join(
                [*(buffered_text for buffered_text, _ in buffer), text]
            ), True
            buffer.clear()
        elif buffer or opens_field:
            buffer.append((text, opens_field))
            yield from flush_buffer(max_lines - 1 if effect == _CONTINUES else 1)
        else:
            yield text, True
    yield from flush_buffer(max_lines - lines_ahead if lines_ahead else 0)
    if buffer:
        yield b"\n".join(text for text, _ in buffer), False
