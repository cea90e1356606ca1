"""Keep documents that pass word-level heuristics and consist mostly of content lines rather than boilerplate.

Words are delimited by ASCII whitespace and lines by line feeds. Blank lines are ignored.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    xxhash64,
)

from orderlens.llm.expressions import (
    WORD_PATTERN,
    null_to_empty,
    integer_divide,
    word_count,
)
from orderlens.llm.line_crf import (
    CONTENT,
    SYMBOLS,
    LineModel,
    fit_linear_chain_crf,
    extract_line_features,
)
from orderlens.llm.rows import (
    bounded_sample,
    sample_labelled_documents,
    with_struct_fields,
    limit_to_char_budget,
)
from orderlens.llm.texts import decode, map_texts
from orderlens.sources.scratch import materialize, scratch_scope

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, is_content array<boolean>, content_share double, kept boolean
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def split_nonblank_lines(text: Column | str) -> Column:
    """Split the text into lines, keeping those with at least one word."""
    return F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def build_line_training_set(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_chars: int = 8_000_000,
    min_texts: int = 5,
    max_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Build training rows (``lines``, ``is_content``) from documents with a ``quality`` of 0 or 1 in ``labels``.

    Uses a seeded sample of at most ``max_documents`` documents and ``max_chars`` characters. A line is labelled
    boilerplate if its document is low quality, or if it has at most ``max_words`` words and appears in at least
    ``min_texts`` distinct texts across the corpus. Null labels are ignored.

    Most labelled documents are all content or all boilerplate, so the model would learn that labels never change.
    To counter this, the data is augmented with synthetic texts that mix both classes, built from shuffled line pairs.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("boolean")).dropna()
    sample = sample_labelled_documents(
        documents, valid_labels, max_documents, max_chars, seed
    )
    lines = sample.select(
        "draw",
        "quality",
        posexplode(split_nonblank_lines("text")).alias("number", "line"),
    )
    lines = lines.withColumn("hash", xxhash64("line"))
    short_line_hashes = (
        lines.filter(word_count("line") <= max_words).select("hash").distinct()
    )
    corpus = documents.select(
        xxhash64("text").alias("text_hash"), split("text", "\n").alias("lines")
    )
    corpus_lines = corpus.select(
        "text_hash", explode("lines").alias("line")
    ).withColumn("hash", xxhash64("line"))
    grouped_by_line = corpus_lines.join(broadcast(short_line_hashes), "hash").groupBy(
        "hash"
    )
    doc_frequencies = grouped_by_line.agg(count_distinct("text_hash").alias("texts"))
    frequent_lines = materialize(doc_frequencies.filter(col("texts") >= min_texts))
    line_struct = struct(
        "number", "line", (col("quality") & isnull("texts")).alias("is_content")
    )
    # "draw" values are below 1, so they never collide with the synthetic text IDs.
    synthetic_text_id = 1 + pmod(
        xxhash64("draw", integer_divide(col("number"), 2)), lit(max(sample.count(), 1))
    )
    augmented_lines = lines.join(frequent_lines, "hash", "left").withColumn(
        "place", explode(array("draw", synthetic_text_id))
    )
    texts = augmented_lines.groupBy("place").agg(
        sort_array(collect_list(line_struct)).alias("all")
    )
    return materialize(texts.select(col("all.line").alias("lines"), "all.is_content"))


@scratch_scope()
def fit_line_model(
    labelled: DataFrame,
    max_texts: int = 4_000,
    max_chars: int = 16_000_000,
    penalty: float = 1.0,
) -> LineModel:
    """Fit the line model on rows of non-blank ``lines`` and their ``is_content`` labels.

    Training uses a sample of at most ``max_texts`` rows and ``max_chars`` characters.
    With empty input, the model labels every line as content.
    """
    sample_df = bounded_sample(
        labelled.select("lines", "is_content").dropna(), max_texts, seed=0
    )
    sample_rows = sorted(
        limit_to_char_budget(
            sample_df, F.length(array_join("lines", "")), max_chars
        ).collect()
    )
    sequences = [
        (
            extract_line_features([line.encode() for line in lines]),
            1 - np.array(is_content, int),
        )
        for lines, is_content, _ in sample_rows
    ]
    return fit_linear_chain_crf(sequences, penalty)


def score_line_quality(
    documents: DataFrame, model: LineModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add word statistics, line labels and a ``kept`` flag. Does not shuffle.

    - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: count of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: lines that duplicate an earlier line; ``n_repeat_words``: words within a repeated trigram.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``is_content``: one flag per line; ``content_share``: the fraction of line characters in content lines.

    A document is kept if it passes the base checks and meets the content share threshold. Null or blank texts have
    all-zero statistics and fail. Duplicate rows get the same result; existing columns with these names are overwritten.
    A text of any length is decoded as one sequence, with ties resolved to content. Empty input produces an empty result.
    """
    return with_struct_fields(
        documents,
        map_texts(
            "text",
            lambda texts: [_score_document(t, model, rules) for t in texts],
            _RESULT_SCHEMA,
        ),
    )


def strip_boilerplate(text: Column | str, is_content: Column) -> Column:
    """Remove blank and boilerplate lines from the text."""
    return array_join(
        F.filter(split_nonblank_lines(text), lambda _, i: is_content[i]), "\n"
    )


def _score_document(text: bytes, model: LineModel, rules: QualityRules) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_words(words)
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    stats = (
        len(words),
        len(decode(b"".join(words))),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    base_failed = len(
        words
    ) < rules.min_words or 100 * n_repeat_words > rules.max_repeat_percent * len(words)
    is_content = [
        label == CONTENT for label in model.decode(extract_line_features(lines))
    ]
    line_lengths = [len(decode(line)) for line in lines]
    content_share = sum(
        length for length, content in zip(line_lengths, is_content) if content
    ) / max(sum(line_lengths), 1)
    return (
        *stats,
        base_failed,
        is_content,
        content_share,
        not base_failed and content_share >= rules.min_content_share,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_trigrams = {
        trigram for trigram, count in Counter(trigrams).items() if count > 1
    }
    starts = (
        [
            start
            for start, trigram in enumerate(trigrams)
            if trigram in repeated_trigrams
        ]
        if repeated_trigrams
        else []
    )
    return len({start + offset for start in starts for offset in range(3)})
