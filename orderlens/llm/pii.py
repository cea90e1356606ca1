"""Detect personally identifiable information (PII) in text.

Regex patterns match fixed-format PII. A skip-chain conditional random field (CRF) adds context-dependent entities:
names, street addresses, ID numbers and local phone numbers. Skip edges link repeated and similar tokens, so a name
introduced once ("Dear Ms Moreau") is also detected in mentions with no contextual cues ("MOREAU", "moreau92").
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from orderlens.llm.expressions import SPANS_SCHEMA
from orderlens.llm.pii_patterns import Span, pattern_spans
from orderlens.llm.rows import bounded_sample, limit_to_char_budget
from orderlens.llm.skip_chain import Graph, SkipChainModel, fit_skip_chain
from orderlens.llm.texts import (
    DIGIT,
    UPPER,
    RollingHash,
    Tokens,
    decode,
    expand_ranges,
    map_texts,
    share,
)
from orderlens.sources.scratch import scratch_scope

TAGGED_KINDS = ("name", "address", "id_number", "local_phone")

_NUM_TOKEN_SHAPES = 16
_MIN_LINKED_LENGTH = 3
# Closer repeats get no skip edge; otherwise a word repeated back to back would reinforce itself into a false name.
_MIN_SKIP_DISTANCE = 3
_MIN_TEXTS_FOR_VOCABULARY = 5
_TEXTS_PER_BATCH = 25


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF with its vocabularies: sorted hashes of the known ``words`` and separators (``gaps``)."""

    words: np.ndarray
    gaps: np.ndarray
    model: SkipChainModel

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's pattern spans, followed by its CRF spans ordered by kind and start offset."""
        spans_per_text = [pattern_spans(text) for text in texts]
        tokens = _tokenize_unmatched_text(texts, spans_per_text)
        if not len(tokens):
            return spans_per_text
        labels = self.model.infer(
            _build_graph(tokens, self.words, self.gaps)
        ).tokens.argmax(axis=0)
        run_starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(tokens.owner, prepend=-1)
        )
        run_ends = np.append(run_starts[1:], len(tokens)) - 1
        for label, kind in enumerate(TAGGED_KINDS, 1):
            for first, last in zip(
                run_starts[labels[run_starts] == label],
                run_ends[labels[run_starts] == label],
            ):
                text_index = tokens.owner[first]
                text_offset = tokens.text_starts[text_index]
                spans_per_text[text_index].append(
                    Span(
                        kind,
                        int(tokens.starts[first] - text_offset),
                        int(tokens.ends[last] - text_offset),
                    )
                )
        return spans_per_text


@scratch_scope()
def fit_tagger(
    examples: DataFrame,
    max_examples: int = 3_000,
    max_chars: int = 3_000_000,
    seed: int = 0,
) -> PiiTagger:
    """Fit the tagger on labelled passages, each with a ``text`` and its ``spans`` of ``TAGGED_KINDS``.

    Training uses a seeded sample of at most ``max_examples`` passages and ``max_chars`` characters.
    Rows with nulls and spans of other kinds are ignored. With no examples, the tagger returns only pattern matches.
    """
    sampled_df = bounded_sample(
        examples.select("text", "spans").dropna(), max_examples, seed
    )
    sample = sorted(
        limit_to_char_budget(sampled_df, length("text"), max_chars).collect(),
        key=attrgetter("draw"),
    )

    def tokenize_rows(rows: Sequence) -> Tokens:
        return _tokenize_unmatched_text(
            [row.text for row in rows], [pattern_spans(row.text) for row in rows]
        )

    all_tokens = tokenize_rows(sample)
    word_vocab, gap_vocab = (
        _build_vocabulary(hashes, all_tokens.owner)
        for hashes in _hash_words_and_gaps(all_tokens)
    )
    row_batches = (
        sample[start : start + _TEXTS_PER_BATCH]
        for start in range(0, len(sample), _TEXTS_PER_BATCH)
    )
    batches = [
        (
            _build_graph(tokens, word_vocab, gap_vocab),
            _spans_to_labels(tokens, [row.spans for row in rows]),
        )
        for rows in row_batches
        if len(tokens := tokenize_rows(rows))
    ]
    num_features = sum(
        cardinality
        for _, cardinality in _extract_template_features(
            Tokens([]), word_vocab, gap_vocab
        )
    )
    return PiiTagger(
        word_vocab,
        gap_vocab,
        fit_skip_chain(batches, len(TAGGED_KINDS) + 1, num_features),
    )


def find_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``spans`` with each detection's ``kind``, ``start`` and exclusive ``end`` in code points, without a shuffle.

    Spans are sorted by kind (``PATTERN_KINDS``, then ``TAGGED_KINDS``) and start offset. The CRF never removes
    a pattern match. Ties between labels go to the earlier one, with the non-entity label first. Null or empty
    texts have no spans. Duplicate rows get the same spans, and an existing ``spans`` column is overwritten.
    Each text is tagged as a single sequence regardless of length, and empty input returns an empty result.
    """
    get_tagger = share(documents.sparkSession, tagger)
    spans = map_texts(
        "text",
        lambda texts: get_tagger().tag([decode(text) for text in texts]),
        SPANS_SCHEMA,
    )
    return documents.withColumn("spans", spans)


def _tokenize_unmatched_text(
    texts: Sequence[str], spans_per_text: Sequence[Sequence[Span]]
) -> Tokens:
    """Tokenize the texts after masking their pattern matches."""

    def mask_spans(text: str, spans: Sequence[Span]) -> str:
        characters = list(text)
        for _, start, end in spans:
            characters[start:end] = "_" * (end - start)
        return "".join(characters)

    return Tokens(
        [
            mask_spans(text, spans) if spans else text
            for text, spans in zip(texts, spans_per_text)
        ]
    )


def _hash_words_and_gaps(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Hash each token (lowercased, with digits normalised to 0) and the separators that follow it."""
    hasher = RollingHash(
        tokens.translate(
            lambda character: ord("0" if character.isdigit() else character.lower()[0])
        )
    )
    return hasher(tokens.starts, tokens.ends), hasher(tokens.ends, tokens.gap_ends())


def _build_vocabulary(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the hashes that meet the minimum document frequency, so the CRF learns contexts rather than rare names."""
    _, first_occurrences = np.unique(
        hashes + text_indices.astype(np.uint64), return_index=True
    )
    unique_hashes, doc_frequencies = np.unique(
        hashes[first_occurrences], return_counts=True
    )
    return unique_hashes[doc_frequencies >= _MIN_TEXTS_FOR_VOCABULARY]


def _lookup_vocabulary_ids(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's vocabulary index, or ``len(vocabulary)`` for out-of-vocabulary hashes."""
    indices = np.searchsorted(vocabulary, hashes)
    return np.where(
        np.append(vocabulary, np.uint64(0))[indices] == hashes, indices, len(vocabulary)
    )


def _extract_template_features(
    tokens: Tokens, word_vocab: np.ndarray, gap_vocab: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Return the per-token values and the cardinality of each feature template."""
    word_hashes, gap_hashes = _hash_words_and_gaps(tokens)
    word_ids = _lookup_vocabulary_ids(word_vocab, word_hashes)
    gap_ids = _lookup_vocabulary_ids(gap_vocab, gap_hashes)
    shapes = tokens.shapes().astype(np.int64)
    positions = np.arange(len(tokens))
    num_before = positions - tokens.first_token[tokens.owner]
    num_after = tokens.first_token[tokens.owner + 1] - positions - 1

    def shift(values: np.ndarray, offset: int, fill_value: int) -> np.ndarray:
        return np.where(
            (num_before >= -offset) & (num_after >= offset),
            np.roll(values, -offset),
            fill_value,
        )

    num_gap_shape_pairs = (len(gap_vocab) + 1) * _NUM_TOKEN_SHAPES
    return [
        *(
            (shift(word_ids, offset, len(word_vocab)), len(word_vocab) + 1)
            for offset in (-3, -2, -1, 0, 1, 2)
        ),
        *(
            (
                shift(gap_ids, offset, len(gap_vocab)) * _NUM_TOKEN_SHAPES + shapes,
                num_gap_shape_pairs,
            )
            for offset in (-1, 0)
        ),
        (
            (shift(shapes, -1, 0) * _NUM_TOKEN_SHAPES + shapes) * _NUM_TOKEN_SHAPES
            + shift(shapes, 1, 0),
            _NUM_TOKEN_SHAPES**3,
        ),
        *((shift(word_hashes, offset, 0) == word_hashes, 2) for offset in (-1, 1)),
    ]


def _build_graph(
    tokens: Tokens, word_vocab: np.ndarray, gap_vocab: np.ndarray
) -> Graph:
    values, cardinalities = zip(
        *_extract_template_features(tokens, word_vocab, gap_vocab)
    )
    features = np.stack(values) + np.cumsum([0, *cardinalities[:-1]])[:, None]
    return Graph(
        features,
        np.flatnonzero(np.diff(tokens.owner, prepend=-1)),
        *_build_skip_edges(tokens),
    )


def _build_skip_edges(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Build edges between distant, similar tokens in the same text that are capitalised or end in a digit.

    Tokens are similar if their letters match ignoring case and accents; numbers must match exactly. A word's mentions
    are linked as a binary tree, so there are fewer edges than mentions and evidence propagates in a few iterations.
    """
    is_eligible = (tokens.classes[tokens.starts] == UPPER) | (
        tokens.classes[tokens.ends - 1] == DIGIT
    )
    mentions = np.flatnonzero(
        is_eligible & (tokens.ends - tokens.starts >= _MIN_LINKED_LENGTH)
    )
    mention_ids, char_positions = expand_ranges(
        tokens.starts[mentions], tokens.ends[mentions]
    )
    is_letter = tokens.classes[char_positions] != DIGIT
    is_key_char = (
        is_letter
        | (np.bincount(mention_ids, is_letter, len(mentions)) < _MIN_LINKED_LENGTH)[
            mention_ids
        ]
    )
    normalized_chars = tokens.translate(
        lambda character: ord(unicodedata.normalize("NFD", character.lower())[0])
    )
    bounds = np.searchsorted(mention_ids[is_key_char], np.arange(len(mentions) + 1))
    keys = RollingHash(normalized_chars[char_positions[is_key_char]])(
        bounds[:-1], bounds[1:]
    ) + tokens.owner[mentions].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    keys, mentions = keys[order], mentions[order]
    is_distant = np.ones(len(keys), bool)
    is_distant[1:] = (keys[1:] != keys[:-1]) | (np.diff(mentions) >= _MIN_SKIP_DISTANCE)
    keys = keys[is_distant]
    mentions = mentions[is_distant]
    group_starts = np.searchsorted(keys, keys)
    rank = np.arange(len(keys)) - group_starts
    return mentions[(group_starts + (rank - 1) // 2)[rank > 0]], mentions[rank > 0]


def _spans_to_labels(
    tokens: Tokens, spans_per_text: Sequence[Sequence[Span]]
) -> np.ndarray:
    labels = np.zeros(len(tokens), np.int64)
    for text_offset, spans in zip(tokens.text_starts, spans_per_text):
        for kind, start, end in spans:
            if kind in TAGGED_KINDS:
                start_token, end_token = np.searchsorted(
                    tokens.starts, [text_offset + start, text_offset + end]
                )
                labels[start_token:end_token] = TAGGED_KINDS.index(kind) + 1
    return labels
