"""Group and remove near-duplicate documents by their 64-bit SimHash fingerprints.

When fingerprints are split into six blocks, any two within Hamming distance 3 match on at least three blocks.
Each combination of three blocks is therefore used as a join key, and only the resulting candidate pairs are compared
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). A three-block key has about 32 bits, which keeps
random collisions rare across billions of documents. If near-duplicates still produce a hot key, the bits that vary
within it are recursively split into blocks, so comparisons grow linearly rather than quadratically with its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderlens.llm.components import connected_components, local_connected_components
from orderlens.llm.rows import select_rows_by_digest, row_digest
from orderlens.llm.texts import map_texts
from orderlens.operators.frames import union_by_name
from orderlens.session import get_shuffle_parallelism
from orderlens.sources.scratch import materialize

_HASH_SEED = 42
_MAX_PENDING_EDGES = 200_000


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria and search partitioning settings. The last three fields affect only performance."""

    shingle_words: int = 3
    max_distance: int = 3
    blocks_per_key: int = 3
    cell_size: int = 1024
    crowd_size: int = 16_384


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count every time. A text
    shorter than ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    return map_texts(
        text,
        lambda texts: [_fingerprint(text_bytes, shingle_words) for text_bytes in texts],
        "long",
    )


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all null and blank texts form
    one group. Rows with null IDs are grouped too, but ``component_id`` is null only if every ID in the group is null.
    Duplicate rows are preserved. Only ``doc_id`` and ``text`` are read. Texts are never truncated,
    a fingerprint bit with tied votes is 0, and empty input returns an empty result.
    """
    members = _assign_groups(documents.select("doc_id", "text"), settings)
    component_ids = materialize(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken by row digest.
    """
    members = _assign_groups(
        documents.select("doc_id", row_digest().alias("digest"), "text"), settings
    )
    canonical = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
    return select_rows_by_digest(
        documents,
        materialize(members.groupBy("group").agg(canonical["digest"].alias("digest"))),
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct ``fingerprint`` values that connect all near-duplicates.

    Hot keys, shared by more than ``crowd_size`` fingerprints, are replaced by longer keys. Each remaining key is hashed
    into buckets of about ``cell_size`` fingerprints, and every pair of its buckets is joined into one row, so no
    near-duplicate pair is missed. Tasks emit a spanning forest rather than every verified pair, which gives the same
    connected components.
    """
    masks = [lit(mask).cast("long") for mask in _build_key_masks(settings)]
    keys = array(
        *(xxhash64(mask, col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    # Repartition first: fingerprints are so small that a single task would otherwise read and explode many millions.
    repartitioned = fingerprints.repartition(
        get_shuffle_parallelism(fingerprints.sparkSession), "fingerprint"
    )
    keyed = split_hot_keys(
        repartitioned.select("fingerprint", explode(keys).alias("key")), settings
    )
    with_bucket_counts = keyed.withColumn(
        "cells", ceil(col("count") / settings.cell_size)
    )
    bucketed = with_bucket_counts.withColumn(
        "cell", pmod(xxhash64("fingerprint"), col("cells"))
    )
    buckets = bucketed.groupBy("key", "cells", "cell").agg(
        collect_list("fingerprint").alias("members")
    )
    high_buckets = sequence("cell", col("cells") - 1)
    low_buckets = sequence(lit(0), "cell")
    join_keys = ["key", "low", "high"]
    left = buckets.select("key", "cell", explode(high_buckets), "members").toDF(
        *join_keys, "left"
    )
    right = buckets.select("key", explode(low_buckets), "cell", "members").toDF(
        *join_keys, "right"
    )
    candidates = left.join(right, join_keys).select("left", "right")
    edges = candidates.mapInArrow(
        lambda batches: _verify_candidates(batches, settings.max_distance),
        "left long, right long",
    )
    return edges.distinct()


def split_hot_keys(
    keyed: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Split hot keys and return ``fingerprint``, ``key`` and the key's ``count``, between 2 and ``crowd_size``.

    Near-duplicates that shared a key still share one. Each iteration adds a fraction of a hot key's varying bits
    to the key, and a key with few varying bits has few members, so only a few iterations are needed.
    """
    # A key with over 2**max_distance members has enough varying bits to give every block at least one.
    is_hot = col("count") > max(settings.crowd_size, 1 << settings.max_distance)
    result_dfs = []
    while True:
        key_counts = materialize(keyed.groupBy("key").count().filter(col("count") > 1))
        result_dfs.append(keyed.join(key_counts.filter(~is_hot), "key"))
        hot_keys = key_counts.filter(is_hot).select("key")
        if hot_keys.isEmpty():
            return union_by_name(result_dfs)
        members = materialize(keyed.join(materialize(hot_keys), "key"))
        keyed = materialize(_refine_keys(members, settings.max_distance + 1).distinct())


def _refine_keys(members: DataFrame, num_blocks: int) -> DataFrame:
    """Split the bits that vary within each key into ``num_blocks`` blocks and emit a new key per member and block."""
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    bit_positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit("varying", position) == 1
    )

    def set_bit(mask: Column, position: Column) -> Column:
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))

    def build_mask(block: int) -> Column:
        return aggregate(
            F.filter(bit_positions, lambda _, index: index % num_blocks == block),
            lit(0).cast("long"),
            set_bit,
        )

    masks = (
        members.groupBy("key")
        .agg(varying_bits)
        .select("key", array(*map(build_mask, range(num_blocks))).alias("masks"))
    )
    keys = transform(
        "masks", lambda mask: xxhash64("key", mask, col("fingerprint").bitwiseAND(mask))
    )
    return members.join(materialize(masks), "key").select(
        "fingerprint", explode(keys).alias("key")
    )


def _assign_groups(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``group`` columns. Fingerprints are deduplicated before the search."""
    fingerprinted = materialize(
        documents.withColumn(
            "fingerprint", fingerprint("text", settings.shingle_words)
        ).drop("text")
    )
    distinct_fingerprints = materialize(fingerprinted.select("fingerprint").distinct())
    groups = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, settings)
    ).toDF("fingerprint", "group")
    return fingerprinted.join(groups, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).view("<i8").item()


def _build_key_masks(settings: SimHashSettings) -> list[int]:
    """Return a bitmask per block combination, as signed longs. Near-duplicates match under at least one mask."""
    num_blocks = settings.max_distance + settings.blocks_per_key
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(blocks, settings.blocks_per_key)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pairs, num_pending = [], 0
    for batch in batches:
        for bucket_pair in zip(batch["left"], batch["right"]):
            left, right = (bucket.values.to_numpy() for bucket in bucket_pair)
            left_indices, right_indices = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            pairs.append((left[left_indices], right[right_indices]))
            num_pending += len(left_indices)
            if num_pending > _MAX_PENDING_EDGES:
                yield _build_spanning_forest(pairs)
                pairs, num_pending = [], 0
    if pairs:
        yield _build_spanning_forest(pairs)


def _build_spanning_forest(
    pairs: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    nodes, roots = local_connected_components(*map(np.concatenate, zip(*pairs)))
    return pa.record_batch(
        [roots[nodes != roots], nodes[nodes != roots]], names=["left", "right"]
    )
