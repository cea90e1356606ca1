import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderlens.llm import queries
from orderlens.llm.components import connected_components
from orderlens.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    split_hot_keys,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_of(nodes, edges):
    """Return the connected components of the graph as a set of frozensets."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node[left] |= component_by_node[right]
            component_by_node |= dict.fromkeys(
                component_by_node[right], component_by_node[left]
            )
    return set(map(frozenset, component_by_node.values()))


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance))


def reference_groups(documents):
    fingerprints = [reference_fingerprint(row[1]) for row in documents]
    for group in groups_of(
        range(len(fingerprints)), find_near_duplicate_pairs(fingerprints)
    ):
        min_doc_id = min({documents[i][0] for i in group} - {None}, default=None)
        yield from ((documents[i][0], fingerprints[i], min_doc_id) for i in group)


def test_sample_groups_match_all_pairs_comparison(
    spark, sample_corpus, sample_documents
):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_groups(sample_documents)
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_corpus), expected)


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text(1, 1500).split()
    rows = [
        (
            edits,
            " ".join([*generate_text(2, 10 * edits).split(), *words[10 * edits :]]),
            "web",
        )
        for edits in range(25)
    ]
    expected = list(reference_groups(rows))
    assert any(
        left[2] == right[2] and (left[1] ^ right[1]).bit_count() > 3
        for left in expected
        for right in expected
    )
    actual = find_near_duplicate_groups(make_df(spark, rows)).collect()
    assert_same_rows([(row[0], row[1] % 2**64, row[2]) for row in actual], expected)


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(cell_size=40), SimHashSettings(max_distance=5, blocks_per_key=1)],
)
def test_dense_cluster_stays_connected_without_emitting_all_pairs(spark, settings):
    rng = random.Random(0)
    centers = [rng.getrandbits(64) for _ in range(100)]

    def flip_random_bits(center):
        return center ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))
        )

    fingerprints = list(
        {
            flip_random_bits(center) - 2**63
            for center in centers * 5 + centers[:1] * 2000
        }
    )
    pairs = [
        (fingerprints[i], fingerprints[j])
        for i, j in find_near_duplicate_pairs(fingerprints, settings.max_distance)
    ]
    edges = find_near_duplicate_edges(
        make_df(spark, zip(fingerprints), "fingerprint long"), settings
    ).collect()
    assert groups_of(fingerprints, edges) == groups_of(fingerprints, pairs)
    assert len(edges) < len(pairs) / 10


def make_skewed_fingerprints(size):
    """Return signed fingerprints that share their low 40 bits.

    Each has a near-duplicate at Hamming distance 3, and few have any other near-duplicates.
    """
    rng = random.Random(size)
    fingerprints = [rng.getrandbits(24) << 40 for _ in range(size // 2)]
    near_duplicates = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(40, 64), 3))
        for fingerprint in fingerprints
    ]
    return sorted(
        {fingerprint - 2**63 for fingerprint in fingerprints + near_duplicates}
    )


def test_hot_key_splitting_bounds_bucket_size_and_keeps_near_duplicates_together(spark):
    fingerprints = make_skewed_fingerprints(2000)
    keyed_df = make_df(
        spark,
        [(fingerprint, 0) for fingerprint in fingerprints + fingerprints[:1] * 50],
        "fingerprint long, key long",
    )
    rows = split_hot_keys(keyed_df, SimHashSettings(crowd_size=20)).collect()
    keys_by_fingerprint = defaultdict(set)
    for row in rows:
        keys_by_fingerprint[row.fingerprint].add(row.key)
    bucket_sizes = Counter(row.key for row in rows)
    assert all(2 <= bucket_sizes[row.key] == row["count"] <= 20 for row in rows)
    assert sum(size**2 for size in bucket_sizes.values()) < len(fingerprints) ** 2 / 20
    assert all(
        keys_by_fingerprint[fingerprints[i]] & keys_by_fingerprint[fingerprints[j]]
        for i, j in find_near_duplicate_pairs(fingerprints)
    )


def test_hot_key_splitting_preserves_groups(spark):
    fingerprints = make_skewed_fingerprints(1000)
    expected = groups_of(
        fingerprints,
        [
            (fingerprints[i], fingerprints[j])
            for i, j in find_near_duplicate_pairs(fingerprints)
        ],
    )
    settings = SimHashSettings(blocks_per_key=1, cell_size=4, crowd_size=1)
    assert len(expected) > 300
    assert (
        groups_of(
            fingerprints,
            find_near_duplicate_edges(
                make_df(spark, zip(fingerprints), "fingerprint long"), settings
            ).collect(),
        )
        == expected
    )


@pytest.mark.parametrize("links_per_task", [30, 10**6])
def test_connected_components_handles_long_paths_and_large_stars(spark, links_per_task):
    edges = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(1001, 1400)),
        (2000, 2001),
        (2001, 2000),
        (9, 9),
    ]
    labels = connected_components(
        make_df(spark, edges, "left long, right long"), links_per_task
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and len({row.component for row in labels}) == 3
    assert groups_of(nodes, labels) == groups_of(nodes, edges)


def test_edge_case_groups_match_reference(odd_documents):
    actual = find_near_duplicate_groups(
        with_conflicting_columns(odd_documents)
    ).collect()
    assert_same_rows(
        [(row[0], row[1] % 2**64, row[2]) for row in actual],
        reference_groups(EDGE_CASE_DOCUMENTS),
    )


def test_deduplication_keeps_one_complete_row_per_group(odd_documents):
    documents = with_conflicting_columns(odd_documents)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_same_rows(
        deduplicated_df.select(odd_documents.columns),
        [EDGE_CASE_DOCUMENTS[i] for i in (1, 4, 6, *range(8, 14))],
    )
