"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from orderlens.llm import queries
from orderlens.llm.pii import TAGGED_KINDS, find_pii, fit_tagger
from orderlens.llm.pii_examples import generate_pii_examples
from orderlens.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from orderlens.llm.skip_chain import Graph, SkipChainModel
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, format_spans, with_conflicting_columns
from tests.support import assert_same_rows


def by_patterns(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        weighted_digits = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_corpus):
    return fit_tagger(
        generate_pii_examples(queries.read_table(spark, sample_corpus, "documents"))
    )


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        ".",
        "1",
        "0025",
        "256",
        "1.2",
        " ",
        "-",
        "+4",
        "(",
        "é",
        "٣",
    ]
    fragments += ["4111 1111", "1111"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(5000)]
    actual = list(map(pattern_spans, texts))
    assert actual == list(map(by_patterns, texts))
    assert {span.kind for spans in actual for span in spans} == set(PATTERN_KINDS)
    assert pattern_spans("a" * 10**6 + " " + "9" * 10**6 + ".1.1.1") == []


@pytest.mark.parametrize(
    ("text_firsts", "tolerance"), [([0, 3], 1e-9), ([0], 0.02)], ids=["tree", "loop"]
)
def test_beliefs_match_brute_force_marginals(text_firsts, tolerance):
    rng = np.random.default_rng(0)
    model = SkipChainModel(
        rng.normal(size=(3, 6)), *rng.normal(scale=0.6, size=(2, 3, 3))
    )
    non_initial_tokens = [token for token in range(6) if token not in text_firsts]
    token_marginals = np.zeros((3, 6))
    chain_marginals = np.zeros((3, 3))
    skip_marginals = np.zeros((3, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=6)):
        label_pairs = (
            labels[np.subtract(non_initial_tokens, 1)],
            labels[non_initial_tokens],
        )
        edge_score = model.chain[label_pairs].sum() + model.skip[labels[1], labels[5]]
        weight = np.exp(model.unary[labels, range(6)].sum() + edge_score)
        token_marginals[labels, range(6)] += weight
        np.add.at(chain_marginals, label_pairs, weight)
        skip_marginals[labels[1], labels[5]] += weight
    beliefs = model.infer(
        Graph(
            np.arange(6)[None, :], np.array(text_firsts), np.array([1]), np.array([5])
        )
    )
    for actual, unnormalized in zip(
        beliefs, (token_marginals, chain_marginals, skip_marginals)
    ):
        assert actual == pytest.approx(
            unnormalized / skip_marginals.sum(), abs=tolerance
        )


def test_skip_edges_propagate_name_labels_to_distant_mentions(tagger, sample_documents):
    def extract_names(model, text):
        return [
            text[start:end]
            for kind, start, end in model.tag([text])[0]
            if kind == "name"
        ]

    filler = sample_documents[1].text.lower()
    later_mentions = f" {filler} then MOREAU left {filler} and Moréau said that moreau92 is the login"
    assert extract_names(tagger, "Dear Ms Moreau, thanks" + later_mentions) == [
        "Moreau",
        "MOREAU",
        "Moréau",
        "moreau92",
    ]
    assert extract_names(tagger, "We met near Moreau today" + later_mentions) == []
    chain_only_tagger = replace(
        tagger, model=replace(tagger.model, skip=np.zeros_like(tagger.model.skip))
    )
    assert (
        len(extract_names(chain_only_tagger, "Dear Ms Moreau, thanks" + later_mentions))
        < 4
    )


def test_held_out_precision_and_recall_meet_threshold(spark, tagger, large_corpus):
    held_out = generate_pii_examples(
        queries.read_table(spark, large_corpus, "documents"), 400, 1, seed=9
    ).collect()
    expected = {(i, *span) for i, row in enumerate(held_out) for span in row.spans}
    tagged = enumerate(tagger.tag([row.text for row in held_out]))
    predicted = {
        (i, *span) for i, spans in tagged for span in spans if span.kind in TAGGED_KINDS
    }
    assert len(expected & predicted) >= 0.85 * max(len(expected), len(predicted))


def test_edge_case_tagging_is_independent_of_batching(tagger, odd_documents):
    rows = find_pii(with_conflicting_columns(odd_documents), tagger).collect()
    expected = [
        (doc_id, format_spans(tagger.tag([text or ""])[0]), "mine")
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        [(row.doc_id, format_spans(row.spans), row.kept) for row in rows], expected
    )


def test_sample_preserves_pattern_spans_with_few_false_positives(
    spark, sample_corpus, sample_documents
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_corpus).collect()
    }
    assert len(rows_by_id) == len(sample_documents)
    for document in sample_documents:
        spans, row = by_patterns(document.text), rows_by_id[document.doc_id]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert row.spans.startswith(format_spans(spans))
    assert (
        sum(bool(row.spans) and not any(row[1:5]) for row in rows_by_id.values()) <= 2
    )
