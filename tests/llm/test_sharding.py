import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from orderlens.llm import queries
from orderlens.llm.feistel import Permutation
from orderlens.llm.rows import range_partition_and_sort
from orderlens.llm.sharding import assign_shards, write_shards
from orderlens.session import default_settings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))
def test_permutation_is_bijective_for_any_size_and_key(size, key):
    permutation = Permutation(size, key)
    positions = [permutation.position_of(i) for i in range(size)]
    assert (
        sorted(positions)
        == list(map(permutation.number_at, positions))
        == list(range(size))
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 13, 1001, 10**9 + 7])
def test_spark_permutation_matches_python(spark, size):
    indices = range(max(size - 1001, 0), size)
    permutations = [Permutation(size, key) for key in (0, -7, 2**40)]
    positions_df = spark.range(indices.start, size).select(
        *(perm.column(col("id")) for perm in permutations)
    )
    assert positions_df.collect() == [
        tuple(perm.position_of(i) for perm in permutations) for i in indices
    ]


def test_spark_permutation_completes_longest_cycle_walk(spark):
    permutation = max(
        (Permutation(31, key) for key in range(500)), key=Permutation.longest_walk
    )
    assert permutation.longest_walk() >= 4
    positions = [
        row[0]
        for row in spark.range(31).select(permutation.column(col("id"))).collect()
    ]
    assert positions == [permutation.position_of(i) for i in range(31)]


def test_shard_and_slot_are_derived_from_doc_id_rank(
    spark, sample_corpus, sample_documents
):
    permutation = Permutation(len(sample_documents), 0)
    expected = []
    for rank, document in enumerate(sorted(sample_documents)):
        slot, shard = divmod(permutation.position_of(rank), 24)
        text_bytes = document.text.encode()
        expected.append(
            (
                document.doc_id,
                len(text_bytes) + 8,
                zlib.crc32(text_bytes),
                "rows",
                shard,
                slot,
                None,
                rank,
            )
        )
    result = queries.shuffled_shards(spark, sample_corpus)
    assert_same_rows(result, expected)
    assert not re.search("Python|Arrow|Exchange|Window", get_executed_plan(result))


def test_edge_case_documents_get_unique_positions_regardless_of_partitioning(
    odd_documents,
):
    documents = with_conflicting_columns(odd_documents)
    rows = assign_shards(documents, 4).collect()
    assert sorted(row.slot * 4 + row.shard for row in rows) == list(
        range(len(EDGE_CASE_DOCUMENTS))
    )
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert {(row.digest, row.origin, row["a.b"]) for row in rows} == {("mine",) * 3}
    assert_same_rows(assign_shards(documents.repartition(5), 4), rows)
    assert Counter(assign_shards(documents, 4, seed=1).collect()) != Counter(rows)


def test_skewed_sort_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 48_000, 1, 16).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id")
    )
    partition_sizes_df = (
        range_partition_and_sort(skewed_df, ["doc_id"])
        .groupBy(spark_partition_id())
        .count()
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max(row["count"] for row in partition_sizes_df.collect()) < 10_000


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), 3, order_by=["id"]), str(tmp_path / "shards")
    )
    for shard, size in enumerate([167, 167, 166]):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
