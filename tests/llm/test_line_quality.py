import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from orderlens.llm import queries
from orderlens.llm.line_crf import FEATURE_COUNT, LineModel, fit_linear_chain_crf
from orderlens.llm.line_quality import (
    strip_boilerplate,
    fit_line_model,
    score_line_quality,
    build_line_training_set,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = sum(
        any(trigram_counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
        for i in range(len(words))
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def score_all_labelings(model, features):
    """Return the CRF score of every possible label sequence for the given line features."""
    return {
        labels: features @ model.weights @ labels
        + sum(model.transitions[pair] for pair in itertools.pairwise(labels))
        for labels in itertools.product((0, 1), repeat=len(features))
    }


@pytest.fixture(scope="module")
def model(spark, sample_corpus):
    return fit_line_model(
        build_line_training_set(
            *(
                queries.read_table(spark, sample_corpus, t)
                for t in ("documents", "labels")
            )
        )
    )


def test_viterbi_finds_highest_scoring_labeling():
    rng = np.random.default_rng(0)
    for n_lines in [1, 2, 3, 7] * 10:
        model = LineModel(
            rng.normal(size=FEATURE_COUNT), rng.normal(scale=3, size=(2, 2))
        )
        features = rng.normal(size=(n_lines, FEATURE_COUNT))
        scores = score_all_labelings(model, features)
        assert tuple(model.decode(features)) == max(scores, key=scores.get)


def test_fit_maximizes_penalized_log_likelihood():
    rng = np.random.default_rng(1)
    examples = [
        (rng.normal(size=(n_lines, FEATURE_COUNT)), rng.integers(0, 2, n_lines))
        for n_lines in [1, 2, 5, 4] * 5
    ]

    def penalized_log_likelihood(weights, transitions):
        total = -((weights**2).sum() + (transitions**2).sum()) / 2
        for features, labels in examples:
            scores = score_all_labelings(LineModel(weights, transitions), features)
            total += scores[tuple(labels)] - np.logaddexp.reduce(list(scores.values()))
        return total

    fitted = fit_linear_chain_crf(examples, penalty=1.0)
    fitted_params = (fitted.weights, fitted.transitions)
    perturbed_params = (
        [param + rng.normal(scale=0.01, size=param.shape) for param in fitted_params]
        for _ in range(20)
    )
    assert all(
        penalized_log_likelihood(*params) < penalized_log_likelihood(*fitted_params)
        for params in perturbed_params
    )


def test_sample_metrics_match_reference(spark, sample_corpus, sample_documents):
    result = queries.content_lines(spark, sample_corpus).collect()
    assert_same_rows(
        [row[:7] for row in result],
        [(doc.doc_id, *reference_metrics(doc.text)) for doc in sample_documents],
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_edge_case_metrics_match_reference(spark, model):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "a a a a\n\n \n \na a a a\r\na a a a\n<b>#", "a"),
        (21, "x y z q x y z", "a"),
    ]
    scored_df = score_line_quality(
        with_conflicting_columns(make_df(spark, rows)), model
    )
    assert_same_rows(
        scored_df.select("doc_id", "size", *METRIC_COLUMNS),
        [(row[0], "mine", *reference_metrics(row[1])) for row in rows],
    )


def test_held_out_documents_are_filtered_by_quality(spark, model, large_corpus):
    documents, labels = (
        queries.read_table(spark, large_corpus, table)
        for table in ("documents", "labels")
    )
    scored_df = score_line_quality(
        documents.join(labels, "doc_id").filter("doc_id >= 1000"), model
    ).filter("NOT base_failed")
    keep_rate_by_quality = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_quality[1] > 0.99 and keep_rate_by_quality[0] < 0.02


def test_filters_by_content_ratio_and_strips_boilerplate(spark, model):
    # Synthetic pages that combine an article with navigation menus.
    article = generate_text(1, 90)
    menus = [generate_text(seed, 40).replace(" ", " | ") for seed in range(2, 6)]
    texts = [
        "\n".join([menus[0], "", article, article[::-1]]),
        "\n".join([*menus[:2], article, *menus[2:]]),
    ]
    scored_df = score_line_quality(make_documents_df(spark, texts), model).orderBy(
        "doc_id"
    )
    mostly_article, mostly_menus = scored_df.withColumn(
        "text", strip_boilerplate("text", col("is_content"))
    ).collect()
    assert mostly_article.kept and mostly_article.text == f"{article}\n{article[::-1]}"
    assert not mostly_menus.kept and not mostly_menus.base_failed
