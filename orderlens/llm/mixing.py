"""Mix sources to target weights by sampling whole documents whose sizes sum to each source's budget.

Each source is first repeated for as many full passes as its budget allows. Filling the remainder is a subset-sum
problem, solved on the source's histogram of document sizes, which has at most ``sqrt(2 * total size)`` rows
regardless of the document count. Seeded sampling then selects the required number of documents of each size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from orderlens.llm.expressions import constant_array, integer_divide, word_count
from orderlens.llm.rows import with_row_numbers, select_rows_by_digest, row_digest
from orderlens.operators.frames import null_safe_join
from orderlens.sources.scratch import materialize

# Minimum portion of a budget reserved for the knapsack. The rest is allocated proportionally across all sizes.
_KNAPSACK_BUDGET = 1 << 16


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling through ``pattern`` in code point order, nulls last."""
    sources, _ = with_row_numbers(
        documents.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    weight = constant_array(pattern, "double")[
        (col("row_number") % len(pattern)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_passes: int,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    The total budget, ``budget_share`` times the corpus size, is split across sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_passes`` times the source size, and the excess is redistributed to
    the other sources by weight. ``size`` defaults to the word count; pass a column such as a token count to override.

    The result has ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and the row's ``digest``.
    The total size selected from a source equals its target rounded to an integer, or the nearest sum the knapsack
    can reach, with ties going to the lower sum. Null is treated as a regular source. Sources without a positive
    weight get no copies, and duplicate weight rows are summed. Null or blank texts have size 0 and are included only
    in full passes. Duplicate rows count as separate documents, and documents are never split, however long. Other
    columns affect only the digest, regardless of their names. Empty input returns an empty plan.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    sized_df = materialize(
        documents.select(
            "doc_id", "source", size.alias("size"), row_digest().alias("digest")
        )
    )
    # Avoid a window function, which would rank all documents with the same source and size in a single task.
    ranked_df, _ = with_row_numbers(
        sized_df, ["source", "size", xxhash64(lit(seed), "digest")]
    )
    histogram = materialize(
        ranked_df.groupBy("source", "size").agg(
            count("*").alias("count"), F.min("row_number").alias("first_number")
        )
    )
    targets = _compute_source_targets(histogram, weights, budget_share, max_passes)

    def compute_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        quotas = select_counts_for_budget(
            group["size"].to_numpy(),
            group["count"].to_numpy(),
            group["remainder"][0].as_py(),
            seed,
        )
        return group.append_column("quota", pa.array(quotas))

    budgets = null_safe_join(histogram, targets, ["source"])
    quota_schema = budgets.schema.toNullable().add("quota", "long")
    quotas = materialize(
        budgets.groupBy("source").applyInArrow(compute_source_quotas, quota_schema)
    )
    is_sampled = col("row_number") - col("first_number") < col("quota")
    copies = (col("passes") + is_sampled.cast("int")).alias("copies")
    plan_df = null_safe_join(ranked_df, quotas, ["source", "size"])
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", copies, "digest"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with each row of ``documents`` repeated as specified by the ``plan`` built from them."""
    selected_digests = plan.select(
        explode(array_repeat("digest", col("copies").cast("int"))).alias("digest")
    )
    return select_rows_by_digest(documents, selected_digests)


def select_counts_for_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``, so their total size matches ``budget``.

    ``sizes`` must be ascending. Apart from a reserve, the budget is filled by sampling every size at the same rate,
    which preserves the size distribution. The knapsack fills only the reserve, so its dynamic programming table
    scales with the longest document rather than the budget.
    """
    quotas = np.zeros(len(sizes), np.int64)
    rng = np.random.default_rng(seed)
    nonzero_indices = np.flatnonzero(sizes > 0)
    proportional_budget = budget - max(_KNAPSACK_BUDGET, 2 * int(sizes[-1]))
    if proportional_budget > 0:
        sampling_rate = proportional_budget / int(sizes @ counts)
        carry = 0.0
        # Stochastic rounding avoids bias toward any size; the rounding error carries over to the smaller sizes.
        for index in nonzero_indices[::-1]:
            target_count = sampling_rate * counts[index] + carry / sizes[index]
            quotas[index] = min(
                max(math.floor(target_count + rng.random()), 0), counts[index]
            )
            carry = (target_count - quotas[index]) * sizes[index]
    order = rng.permutation(nonzero_indices)
    quotas[order] += bounded_knapsack(
        sizes[order], (counts - quotas)[order], budget - int(sizes @ quotas)
    )
    return quotas


def bounded_knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return a count per positive size, up to ``counts``, giving the sum nearest to ``budget`` (lower on a tie)."""
    reachable = np.zeros(budget + min(budget, sizes.max(initial=0)) + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    bundles = []
    for index, num_items in _binary_split_counts(
        np.minimum(counts, (len(reachable) - 1) // sizes)
    ):
        if reachable[budget]:
            break
        bundle_size = num_items * sizes[index]
        new_sums = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[new_sums], last_bundle[new_sums] = True, len(bundles)
        bundles.append((index, num_items))
    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected_counts = np.zeros(len(sizes), np.int64)
    while total:
        index, num_items = bundles[last_bundle[total]]
        selected_counts[index] += num_items
        total -= num_items * sizes[index]
    return selected_counts


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4 and so on, whose subset sums cover every value up to that count."""
    for index, remaining in enumerate(counts.tolist()):
        num_items = 1
        while remaining > 0:
            yield index, min(num_items, remaining)
            remaining = remaining - num_items
            num_items = 2 * num_items


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_passes: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``, split into full ``passes`` and a ``remainder``."""
    totals = histogram.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    positive_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(null_safe_join(totals, positive_weights, ["source"], "left"))
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_passes
    # Water-filling: increase the size per unit of weight until no additional source reaches its cap.
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= cap
        sum_columns = ("source_size", when(is_capped, cap), when(~is_capped, weight))
        corpus_size, capped_size, uncapped_weight, num_capped = sources.agg(
            *map(F.sum, sum_columns), count_if(is_capped)
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight,
            (budget_share * corpus_size - (capped_size or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped
    target = least(weight * size_per_weight, cap)
    budget = floor(target + 0.5)
    pass_size = greatest("source_size", lit(1))
    passes = integer_divide(budget, pass_size).alias("passes")
    remainder = (budget % pass_size).alias("remainder")
    return sources.select(
        "source", "source_size", target.alias("target"), passes, remainder
    )
