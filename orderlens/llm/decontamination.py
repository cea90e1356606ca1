"""Find and remove documents that contain benchmark items, either verbatim or lightly edited.

A sliding window of each item's length moves over every document one word at a time. A multi-index of the items'
SimHash fingerprints finds all candidates within a Hamming radius of the window's fingerprint, and candidates are
verified by weighted Jaccard similarity of their shingles. Words are lowercased runs of letters and digits, so matching
ignores case, punctuation and line breaks. Shingles that occur in many items are down-weighted, so a shared template
does not cause a match. A document shorter than an item is compared with it as a whole.

The benchmark is broadcast to the executors, so documents are never shuffled. A benchmark too large to broadcast
is split into blocks of bounded size, and the documents are scanned once per block.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log2,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from orderlens.llm.texts import Tokens, decode, map_texts, share
from orderlens.llm.window_search import FULL_WEIGHT, ItemIndex, SearchSettings, Shingles
from orderlens.sources.scratch import materialize, scratch_scope

# One item's Hamming index entries use as much task memory as this many shingles.
_SHINGLES_PER_ENTRY = 500


class Benchmark:
    """Benchmark items (``item_id``, ``text``), indexed and broadcast to the executors.

    An item with fewer words than a shingle matches only in full. Null items, items without words and an empty
    benchmark match nothing. Items are deduplicated. ``block_shingles`` limits the size of an index block,
    at about 30 bytes per shingle; it does not affect the result.
    """

    def __init__(
        self,
        items: DataFrame,
        settings: SearchSettings = SearchSettings(),
        block_shingles: int = 4_000_000,
    ) -> None:
        id_type = items.schema["item_id"].dataType.simpleString()
        self._result = f"array<struct<item_id: {id_type}, start: int, end: int, distance: int, similarity: double>>"
        with scratch_scope():
            weighted_items = materialize(
                _build_weighted_shingles(items, settings.shingle_words)
            )
            memory_costs = (
                weighted_items.groupBy("size")
                .agg(F.sum(size("hashes") + _SHINGLES_PER_ENTRY))
                .collect()
            )
            self._searches = []
            for shingle_size, cost in sorted(memory_costs):
                num_blocks = -(-cost // block_shingles)
                same_size_items = weighted_items.filter(col("size") == shingle_size)
                for block_id in range(num_blocks):
                    block_items = same_size_items.filter(
                        pmod(xxhash64("item_id", "hashes"), lit(num_blocks)) == block_id
                    )
                    self._searches += _build_block_searchers(
                        block_items, shingle_size, settings
                    )

    def matches_by_block(self, text: Column | str) -> list[Column]:
        """Return one array column per index block, holding the items found in the text."""
        return [map_texts(text, search, self._result) for search in self._searches] or [
            array().cast(self._result)
        ]


def find_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return one row per matching document and benchmark item. Clean, null and empty documents produce no rows.

    The columns are ``doc_id``, ``item_id``, the ``start`` and exclusive ``end`` of the best window in code points,
    its Hamming ``distance`` and its ``similarity``. Similarity ties resolve to the first window.
    Duplicate documents are reported once per occurrence. Other input columns are not read.
    Texts are searched in full regardless of length, and empty input produces an empty result.
    """
    match_dfs = (
        documents.select("doc_id", inline(matches))
        for matches in benchmark.matches_by_block("text")
    )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the input rows with no :func:`find_contamination` match, including null, empty and duplicate ones."""
    *earlier_filters, last_filter = (
        size(matches) == 0 for matches in benchmark.matches_by_block("text")
    )
    for is_clean in earlier_filters:
        documents = materialize(documents.filter(is_clean))
    return documents.filter(last_filter)


def _build_weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's shingle ``size`` and the ``hashes`` and ``weights`` of its shingles."""

    def hash_shingles(text: bytes) -> tuple[int, np.ndarray]:
        tokens = Tokens([decode(text)])
        shingle_size = min(shingle_words, len(tokens))
        shingles = Shingles(tokens, shingle_size)
        return shingle_size, shingles.hashes[shingles.left_in_text > 0].view(np.int64)

    shingles_col = map_texts(
        "text",
        lambda texts: list(map(hash_shingles, texts)),
        "size int, hashes array<long>",
    )
    distinct_items = items.select("item_id", "text").distinct()
    shingled_items = distinct_items.select(
        "item_id", sha2("text", 256).alias("digest"), shingles_col.alias("shingles")
    )
    exploded_hash = explode("shingles.hashes").alias("hash")
    item_hashes = materialize(
        shingled_items.select("item_id", "digest", "shingles.size", exploded_hash)
    )
    weight = ceil(FULL_WEIGHT / (1 + log2("count"))).cast("byte").alias("weight")
    weights = item_hashes.distinct().groupBy("hash").count().select("hash", weight)
    grouped_by_item = item_hashes.join(weights, "hash").groupBy(
        "item_id", "digest", "size"
    )
    shingle_bags = grouped_by_item.agg(
        sort_array(collect_list(struct("hash", "weight"))).alias("bag")
    )
    return shingle_bags.select(
        "item_id",
        "size",
        col("bag.hash").alias("hashes"),
        col("bag.weight").alias("weights"),
    )


def _build_block_searchers(
    block: DataFrame, shingle_size: int, settings: SearchSettings
) -> list[Callable[[list[bytes]], list]]:
    """Return a list with one function that searches texts for the block's items, or an empty list for an empty block."""
    table = block.toArrow().sort_by("item_id")
    if not table.num_rows:
        return []
    items = [
        (hashes.values.to_numpy().view(np.uint64), weights.values.to_numpy())
        for hashes, weights in zip(table["hashes"], table["weights"])
    ]
    get_shared_index = share(
        block.sparkSession,
        (table["item_id"].to_pylist(), ItemIndex(items, shingle_size, settings)),
    )

    def search(texts: list[bytes]) -> list[list[tuple]]:
        item_ids, index = get_shared_index()
        matches = [[] for _ in texts]
        for text_idx, item_idx, *match_fields in index.search(
            [decode(text) for text in texts]
        ):
            matches[text_idx].append((item_ids[item_idx], *match_fields))
        return matches

    return [search]
