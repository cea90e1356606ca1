"""Tokenise a corpus and write it as shards in training order.

Documents are concatenated into one token stream and packed into fixed-length sequences. A keyed Feistel permutation
assigns each sequence a global slot, and each slot range becomes one shard. The data is therefore shuffled once, at
write time, and the trainer reads the files sequentially.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from orderlens.llm.expressions import integer_divide
from orderlens.llm.feistel import Permutation
from orderlens.llm.rows import range_partition_and_sort, compute_partition_offsets
from orderlens.llm.shard_files import (
    INDEX_FOLDER,
    INDEX_SCHEMA,
    MANIFEST_FILE,
    Manifest,
    write_sequence_chunks,
)
from orderlens.llm.texts import expand_ranges, share, iter_batch_slices, to_utf8_bytes
from orderlens.llm.tokenizer import BatchEncoder, Vocabulary
from orderlens.session import default_settings
from orderlens.sources import files
from orderlens.sources.scratch import materialize, scratch_scope

# Large enough that most words in a batch are duplicates, which are encoded only once.
_ENCODE_BATCH_BYTES = 4 << 20
# Each step's output is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    sequences_per_shard: int = 16_384,
    key: int = 0,
    scatter_repeats: bool = False,
    passes: int = 2,
) -> DataFrame:
    """Write the shards, index and manifest to ``output_dir`` and return the index.

    ``output_dir`` must be new or empty, and on storage shared by the executors. The index has one row per sequence:
    ``slot`` (position in training order), ``sequence`` (position in the stream), ``shard``, ``byte_offset``,
    ``n_tokens`` (excluding padding), ``crc32`` (checksum of its bytes) and ``doc_ids``.

    Documents are ordered by a keyed hash, and each is followed by the end-of-text (EOT) token; a null or empty text
    produces only that token. Nothing is truncated: long texts span multiple sequences, and the final sequence is
    padded with EOT. Rows with the same id and text are adjacent unless ``scatter_repeats`` is set, which costs an
    extra shuffle and is useful for data mixes that upsample documents. An empty corpus produces a manifest and no
    shards. Only ``doc_id`` and ``text`` are read. Shards are written in ``passes`` passes, each of which shuffles
    only the tokens of its own shards.
    """
    spark = documents.sparkSession
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError(
            "The sequence length, the shard size and the number of passes must be positive."
        )
    if files.count_glob_matches(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty.")
    index_path = f"{output_dir}/{INDEX_FOLDER}"
    index_schema = from_arrow_schema(INDEX_SCHEMA).add(
        "doc_ids", ArrayType(documents.schema["doc_id"].dataType)
    )
    with scratch_scope(), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        segments_df, total_tokens = _build_token_stream(
            _sort_in_stream_order(documents, key, scatter_repeats),
            vocabulary,
            sequence_length,
        )
        manifest = Manifest(
            vocabulary=vocabulary.name,
            dtype=vocabulary.dtype.str,
            end_of_text=vocabulary.end_of_text,
            sequence_length=sequence_length,
            sequences_per_shard=sequences_per_shard,
            sequences=-(-total_tokens // sequence_length),
            tokens=total_tokens,
            key=key,
        )
        chunks_df = _split_into_sequence_chunks(segments_df, manifest)
        all_shards = range(max(manifest.shards, 1))
        shards_per_pass = -(-len(all_shards) // passes)
        for first_shard in all_shards[::shards_per_pass]:
            index_df = _write_range(
                chunks_df,
                all_shards[first_shard : first_shard + shards_per_pass],
                output_dir,
                manifest,
                index_schema,
            )
            index_df.write.parquet(index_path, mode="append")
    files.write_marker(
        spark, f"{output_dir}/{MANIFEST_FILE}", json.dumps(asdict(manifest), indent=2)
    )
    return spark.read.schema(index_schema).parquet(index_path)


def _sort_in_stream_order(
    documents: DataFrame, key: int, scatter_repeats: bool
) -> DataFrame:
    texts_df = documents.select("doc_id", to_utf8_bytes("text").alias("text"))
    if scatter_repeats:
        counts_df = texts_df.groupBy("doc_id", "text").count()
        texts_df = counts_df.select(
            "doc_id", "text", explode(F.sequence(lit(1), "count")).alias("copy")
        )
    hashed_df = texts_df.select(
        "doc_id",
        "text",
        xxhash64(lit(key).cast("long"), *texts_df.columns).alias("draw"),
    )
    return range_partition_and_sort(hashed_df, ["draw", "doc_id"])


def _build_token_stream(
    sorted_df: DataFrame, vocabulary: Vocabulary, segment_length: int
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` in segments with their global ``start`` offset, and the total token count.

    The segments are materialized before partition offsets are computed, so a task retry cannot shift the offsets.
    """
    get_vocabulary = share(sorted_df.sparkSession, vocabulary)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position = None, 0
        for batch in batches:
            encoder = encoder or BatchEncoder(get_vocabulary())
            for batch_slice in iter_batch_slices(batch["text"], _ENCODE_BATCH_BYTES):
                token_ids, ends = encoder.encode(batch["text"][batch_slice].to_pylist())
                lengths = np.diff(ends, prepend=0)
                doc_idx, segment_idx = expand_ranges(
                    np.zeros_like(ends), -(-lengths // segment_length)
                )
                starts = (ends - lengths)[doc_idx] + segment_idx * segment_length
                tokens = pa.array(
                    [segment.tobytes() for segment in np.split(token_ids, starts[1:])],
                    pa.binary(),
                )
                columns = [
                    batch["doc_id"][batch_slice].take(doc_idx),
                    pa.array(position + starts),
                    tokens,
                ]
                yield pa.record_batch(columns, names=["doc_id", "start", "tokens"])
                position += len(token_ids)

    schema = (
        StructType()
        .add("doc_id", sorted_df.schema["doc_id"].dataType)
        .add("start", "long")
        .add("tokens", "binary")
    )
    metadata_cols = {
        "part": spark_partition_id(),
        "count": integer_divide(length("tokens"), vocabulary.dtype.itemsize),
    }
    segments_df = materialize(
        sorted_df.mapInArrow(tokenise, schema).withColumns(metadata_cols),
        compression="zstd",
    )
    partition_offset, total_tokens = compute_partition_offsets(
        segments_df, col("part"), col("count")
    )
    return (
        segments_df.withColumn("start", partition_offset + col("start")),
        total_tokens,
    )


def _split_into_sequence_chunks(
    segments_df: DataFrame, manifest: Manifest
) -> DataFrame:
    """Split segments at sequence boundaries and assign each chunk its ``sequence``, ``slot`` and ``shard``."""
    seq_len = manifest.sequence_length
    token_bytes = np.dtype(manifest.dtype).itemsize
    start = col("start")
    sequence = col("sequence")
    spanned_sequences = F.sequence(
        integer_divide(start, seq_len),
        integer_divide(start + col("count") - 1, seq_len),
    )
    chunk_start = greatest(sequence * seq_len - start, lit(0))
    chunk_end = (sequence + 1) * seq_len - start
    tokens = substring(
        "tokens",
        (chunk_start * token_bytes + 1).cast("int"),
        ((chunk_end - chunk_start) * token_bytes).cast("int"),
    )
    slot = Permutation(manifest.sequences, manifest.key).column(sequence)
    exploded_df = segments_df.withColumn("sequence", explode(spanned_sequences))
    chunks_df = exploded_df.select(
        "doc_id", "start", "sequence", slot.alias("slot"), tokens.alias("tokens")
    )
    return chunks_df.withColumn(
        "shard", integer_divide(col("slot"), manifest.sequences_per_shard).cast("int")
    )


def _write_range(
    chunks_df: DataFrame,
    shards: range,
    output_dir: str,
    manifest: Manifest,
    schema: StructType,
) -> DataFrame:
    """Return the index entries for ``shards``. Evaluating the result writes the shard files, one per task."""
    output_uri = files.to_qualified_uri(chunks_df.sparkSession, output_dir)
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in write_sequence_chunks(
            (chunk for batch in batches for chunk in batch.to_pylist()),
            output_uri,
            manifest,
        ):
            yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    # Slots are contiguous, so the range partition bounds are known without sampling.
    filtered_df = chunks_df.where(col("shard").between(shards[0], shards[-1]))
    partitioned_df = filtered_df.repartitionById(len(shards), col("shard") - shards[0])
    return partitioned_df.sortWithinPartitions("slot", "start").mapInArrow(
        write_partition, schema
    )
