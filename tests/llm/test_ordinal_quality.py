import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from orderlens.llm import queries
from orderlens.llm.ordinal_quality import (
    SparseRows,
    drop_low_grades,
    fit_cumulative_link,
    fit_quality_model,
    grade_documents,
)
from orderlens.llm.rows import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -2.0, 0.0])
    thresholds = [-2.0, -0.5, 0.0, 3.0]
    dense = rng.normal(size=(20_000, 3))
    ratings = 10.0 * np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(len(dense), *np.nonzero(dense), dense.ravel())
    model = fit_cumulative_link(features, ratings, 3, penalty=0.0)
    assert model.weights == pytest.approx(
        weights, abs=0.08
    ) and model.thresholds == pytest.approx(thresholds, abs=0.08)
    probabilities = model.probabilities(features)
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities @ model.grades).mean() == pytest.approx(
        ratings.mean(), abs=0.1
    )


def test_keeps_only_high_quality_non_toxic_held_out_documents(spark, large_corpus):
    documents, labels = (
        queries.read_table(spark, large_corpus, table)
        for table in ("documents", "labels")
    )
    model = queries.train_quality_model(documents, labels.filter("doc_id % 4 > 0"))
    graded_df = grade_documents(
        documents.join(labels.filter("doc_id % 4 = 0"), "doc_id"),
        model,
        queries.GOOD_GRADE,
    )
    label_means_df = graded_df.groupBy("quality", "toxic").agg(
        avg(col("kept").cast("int")), avg("expected_grade")
    )
    means = label_means_df.collect()
    assert len(means) == 4
    for quality, toxic, keep_rate, expected_grade in means:
        assert keep_rate > 0.99 if quality > toxic else keep_rate < 0.05
        assert expected_grade == pytest.approx(quality + 1 - toxic, abs=0.5)


def test_training_sample_respects_row_and_size_limits_regardless_of_partitioning(
    spark, sample_corpus
):
    documents, labels = (
        queries.read_table(spark, sample_corpus, table)
        for table in ("documents", "labels")
    )
    assert sample_labelled_documents(documents, labels, 50, 10**9, 0).count() == 50
    rows = sample_labelled_documents(documents, labels, 50, 40_000, 0).collect()
    assert 0 < sum(len(row.text) for row in rows) <= 40_000
    assert_same_rows(
        sample_labelled_documents(
            documents.repartition(5), labels.repartition(3), 50, 40_000, 0
        ),
        rows,
    )


def test_handles_edge_case_documents_and_ratings(spark, odd_documents):
    ratings = [
        (1, 5),
        (1, 5),
        (-10, 1),
        (2, 1),
        (5, 5),
        (5, 3),
        (None, 1),
        (6, None),
        (7, float("nan")),
        (99, 4),
    ]
    documents = with_conflicting_columns(odd_documents)
    model = fit_quality_model(
        documents, make_df(spark, ratings, "doc_id long, grade double")
    )
    assert model.grades.tolist() == [1, 3, 5]
    graded_rows = grade_documents(documents, model, min_grade=3).collect()
    assert len(graded_rows) == len(EDGE_CASE_DOCUMENTS)
    for row in graded_rows:
        assert (row.expected_grade is None) == (not split_words(row.text))
        assert row.kept == ((row.tail_probability or 0) >= 0.5)
    assert {row.doc_id: row.kept for row in graded_rows}.items() >= {
        (1, True),
        (-10, False),
    }
    filtered_df = drop_low_grades(documents.repartition(7), model, min_grade=3)
    assert_same_rows(
        filtered_df.select("doc_id", "kept"),
        [(row.doc_id, "mine") for row in graded_rows if row.kept],
    )


@pytest.mark.parametrize(
    ("ratings", "keeps"), [([], True), ([(1, 2)], True), ([(1, 0)], False)]
)
def test_model_with_at_most_one_grade_keeps_or_drops_all_non_empty_texts(
    spark, odd_documents, ratings, keeps
):
    model = fit_quality_model(
        odd_documents, make_df(spark, ratings, "doc_id long, grade int")
    )
    expected = [row for row in EDGE_CASE_DOCUMENTS if keeps and split_words(row[1])]
    assert_same_rows(drop_low_grades(odd_documents, model, min_grade=2), expected)
