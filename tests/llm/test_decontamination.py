import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import queries
from orderlens.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from orderlens.llm.hamming_index import HammingIndex
from orderlens.llm.window_search import SearchSettings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, read_raw_rows

# Synthetic benchmark items, a third of which share a prompt template.
TEMPLATE = "choose the one best answer to the question that follows"
BENCHMARK_ITEMS = [
    (n, (TEMPLATE + " " if n % 3 == 0 else "") + generate_text(100 + n, 12 + 9 * n))
    for n in range(12)
]


def benchmark(spark, items=BENCHMARK_ITEMS, **options):
    return Benchmark(make_df(spark, items, "item_id long, text string"), **options)


def brute_force_best_windows(texts, items):
    """Yield the best matching window per text and item, comparing all item-sized windows on unhashed shingles."""

    def count_shingles(words):
        return Counter(zip(*(words[offset:] for offset in range(5))))

    shingles_by_item = {
        item_id: count_shingles(re.findall(r"\w+", text.lower()))
        for item_id, text in items
    }
    item_frequency = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )

    def total_weight(shingles):
        return sum(
            math.ceil(64 / (1 + math.log2(item_frequency[shingle] or 1))) * count
            for shingle, count in shingles.items()
        )

    for doc_id, text in enumerate(texts):
        words = list(re.finditer(r"\w+", text.lower()))
        for item_id, item_shingles in shingles_by_item.items():
            windows = zip(
                *(
                    words[offset:]
                    for offset in range(min(item_shingles.total() + 4, len(words)))
                )
            )
            scored_windows = [
                (
                    total_weight(shingles & item_shingles)
                    / total_weight(shingles | item_shingles),
                    -window[0].start(),
                    window[-1].end(),
                )
                for window in windows
                if (shingles := count_shingles([word[0] for word in window])).keys()
                & item_shingles.keys()
            ]
            similarity, negated_start, end = max(scored_windows, default=(0, 0, 0))
            if similarity >= 0.8:
                yield doc_id, item_id, -negated_start, end, similarity


@pytest.fixture(scope="module")
def edited_texts():
    """Benchmark items embedded in filler text with up to two words replaced, plus items missing their first two words."""
    rng, texts = random.Random(0), []
    for i in range(60):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = "changed"
        texts.append(
            f"{generate_text(i, i % 15)} {' '.join(words)} {generate_text(-i - 500, i % 7)}"
        )
    return texts + [text.split(" ", 2)[2] for _, text in BENCHMARK_ITEMS]


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 15])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 20, replace=False))
        for i in range(2000)
    ]
    probes = np.tile(indexed, 10) ^ np.array(flip_masks, np.uint64)
    probe_indices, match_indices, _ = HammingIndex(indexed, radius).search(probes)
    assert np.array_equal(
        [probe_indices, match_indices],
        np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius),
    )


def test_contamination_matches_brute_force_search(spark, edited_texts):
    documents = make_documents_df(spark, edited_texts)
    expected = list(brute_force_best_windows(edited_texts, BENCHMARK_ITEMS))
    assert 10 < sum(match[-1] < 1 for match in expected) and len(expected) < len(
        edited_texts
    )
    wide_radius_benchmark = benchmark(spark, settings=SearchSettings(radius=27))
    assert_same_rows(
        find_contamination(documents, wide_radius_benchmark).drop("distance"), expected
    )
    default_matches = find_contamination(documents, benchmark(spark)).collect()
    assert {row[:2] for row in default_matches} <= {
        match[:2] for match in expected
    } and len(default_matches) >= 0.9 * len(expected)
    assert all(
        row.distance <= (15 if row.similarity < 1 else 0) for row in default_matches
    )


def test_splitting_benchmark_into_blocks_preserves_results(spark, edited_texts):
    documents = make_documents_df(spark, edited_texts)
    split_benchmark = benchmark(spark, block_shingles=2500)
    expected = find_contamination(documents, benchmark(spark)).collect()
    assert len(split_benchmark.matches_by_block("text")) == 3
    assert_same_rows(find_contamination(documents, split_benchmark), expected)
    clean_ids = {
        row.doc_id for row in drop_contaminated(documents, split_benchmark).collect()
    }
    assert clean_ids == set(range(len(edited_texts))) - {row.doc_id for row in expected}


def test_matching_ignores_formatting_and_respects_document_boundaries(spark):
    item = BENCHMARK_ITEMS[1][1]
    texts = [
        "😀 “" + item.upper().replace(" ", ",\n ") + "”",
        item[:50],
        item[50:],
        f"{TEMPLATE} {generate_text(7, 40)}",
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts).coalesce(1), benchmark(spark)
    )
    assert_same_rows(matches_df, [(0, 1, 3, len(texts[0]) - 2, 0, 1.0)])


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_documents):
    suffix = " ".join(EDGE_CASE_DOCUMENTS[11][1].split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Other text"),
        (4, generate_text(3, 20)),
        (4, generate_text(3, 20)),
        (5, suffix),
    ]
    documents = with_conflicting_columns(odd_documents)
    edge_case_benchmark = benchmark(spark, items)
    matches_df = find_contamination(documents, edge_case_benchmark).select(
        "doc_id", "item_id"
    )
    assert_same_rows(matches_df, [(5, None), (5, 4), (5, 4), (8, 5)])
    clean_df = drop_contaminated(documents, edge_case_benchmark)
    assert clean_df.columns == documents.columns
    assert_same_rows(
        clean_df.select(odd_documents.columns),
        [row for row in EDGE_CASE_DOCUMENTS if row[0] not in (5, 8)],
    )
    assert drop_contaminated(documents, benchmark(spark, [])).count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_finds_all_sample_leaks_without_shuffle(spark, sample_corpus, sample_documents):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [
        (item.item_id, normalize(item.text))
        for item in read_raw_rows(sample_corpus, "benchmark")
    ]
    texts = [
        (document.doc_id, normalize(document.text)) for document in sample_documents
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    result = queries.benchmark_leaks(spark, sample_corpus)
    assert expected and "Exchange" not in get_executed_plan(result)
    assert_same_rows(result.select("doc_id", "item_id"), expected)
