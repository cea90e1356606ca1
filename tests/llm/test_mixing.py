import itertools
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderlens.llm import queries
from orderlens.llm.mixing import (
    apply_mix,
    bounded_knapsack,
    select_counts_for_budget,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_targets(source_sizes):
    """Allocate 150% of the total size by weights 3, 1, 2, capping each source at 2x and redistributing the excess."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, remaining, targets = (
        dict(zip(sources, itertools.cycle([3, 1, 2]))),
        Fraction(3, 2) * sum(source_sizes.values()),
        {},
    )
    while True:
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = 2 * source_sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_closest_to_targets(plan, documents):
    source_sizes = Counter()
    subset_sum_bitsets = {}
    selected_sizes = Counter()
    for _, text, source in documents:
        source_sizes[source] += len(split_words(text))
        subset_sum_bitsets[source] = subset_sum_bitsets.get(
            source, 1
        ) | subset_sum_bitsets.get(source, 1) << len(split_words(text))
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], float(targets[source]))
        for doc_id, text, source in documents
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in plan], expected
    )
    for row in plan:
        assert 0 <= row.copies <= 2
        selected_sizes[row.source] += row.copies * row.size
    for source, target in targets.items():
        budget = int(target + Fraction(1, 2))
        remainder = budget % max(source_sizes[source], 1)
        errors = (
            abs(total - remainder)
            for total, bit in enumerate(reversed(f"{subset_sum_bitsets[source]:b}"))
            if bit == "1"
        )
        assert abs(selected_sizes[source] - budget) == min(errors)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 6)), max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_sum_closest_to_budget(items, budget):
    sizes, counts = np.array(items, np.int64).reshape(-1, 2).T
    reachable_sums = {
        sizes @ choice
        for choice in itertools.product(*(range(count + 1) for count in counts))
    }
    selected_counts = bounded_knapsack(sizes, counts, budget)
    assert (selected_counts <= counts).all() and sizes @ selected_counts == min(
        sorted(reachable_sums), key=lambda total: abs(total - budget)
    )


@pytest.mark.parametrize("share", [1e-4, 0.37, 0.999])
def test_large_budget_is_met_exactly_and_preserves_size_distribution(share):
    sizes = np.arange(20_000)
    counts = (1e10 / (1 + sizes / 300) ** 5.5).astype(np.int64) + 1
    budget = int(share * (sizes @ counts))
    quotas = select_counts_for_budget(sizes, counts, budget, seed=0)
    assert sizes @ quotas == budget and (0 <= quotas).all() and (quotas <= counts).all()
    assert budget / quotas.sum() == pytest.approx(
        (sizes @ counts) / counts[1:].sum(), rel=0.01
    )


def test_sample_source_totals_are_closest_to_targets(
    spark, sample_corpus, sample_documents
):
    plan = queries.source_mix(spark, sample_corpus).collect()
    assert all(row.taken == row.copies * row.size for row in plan)
    assert_closest_to_targets(
        plan, [(doc.doc_id, doc.text, doc.source) for doc in sample_documents]
    )


def test_edge_case_documents_are_planned_and_mixed_without_truncation(odd_documents):
    documents = with_conflicting_columns(odd_documents)
    plan_df = queries.plan_source_mix(documents)
    assert_closest_to_targets(plan_df.collect(), EDGE_CASE_DOCUMENTS)
    mixed_df = apply_mix(documents, plan_df)
    assert mixed_df.columns == documents.columns
    expected = [
        (row.doc_id, row.size) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert_same_rows(
        [(row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()],
        expected,
    )


def test_selection_among_equal_sizes_depends_on_seed_not_partitioning(spark):
    documents = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 2990, 'web', 'unweighted') AS source"
    )
    weights = make_df(
        spark,
        [("web", 1.0), ("absent", 5.0), ("unweighted", None)],
        "source string, weight double",
    )

    def get_selected_ids(df, seed):
        plan_df = plan_mix(
            df, weights, budget_share=0.25, max_passes=1, size=lit(10), seed=seed
        )
        return {row.doc_id for row in plan_df.filter("copies = 1").collect()}

    baseline_ids = get_selected_ids(documents, 1)
    assert len(baseline_ids) == 750 and max(baseline_ids) < 2990
    assert (
        baseline_ids
        == get_selected_ids(documents.repartition(3), 1)
        != get_selected_ids(documents, 2)
    )
