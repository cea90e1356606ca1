"""Read and write the on-disk format of a tokenised corpus: fixed-stride binary shards, an index and a manifest.

A shard contains only concatenated fixed-length sequences, so any slot's byte offset can be computed directly
and training can resume from a slot number alone. The manifest is written last and acts as the commit marker.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

MANIFEST_FILE = "manifest.json"
INDEX_FOLDER = "index.parquet"
INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "shard": pa.int32(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int32(),
        "crc32": pa.int64(),
    }
)


@dataclass(frozen=True)
class Manifest:
    """Metadata for reading shards. ``Permutation(sequences, key).number_at(slot)`` is a slot's corpus position."""

    vocabulary: str
    dtype: str
    end_of_text: int
    sequence_length: int
    sequences_per_shard: int
    sequences: int
    tokens: int
    key: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files. Only the last shard may be partially filled."""
        return -(-self.sequences // self.sequences_per_shard)


def shard_file_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:07d}.bin"


def read_manifest(folder: str) -> Manifest:
    """Read the manifest from ``folder``, given as an absolute path or a URI."""
    file_system, path = FileSystem.from_uri(folder)
    with file_system.open_input_stream(f"{path}/{MANIFEST_FILE}") as stream:
        return Manifest(**json.loads(stream.read()))


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, seeking directly to ``start_slot``. Does not require Spark."""
    manifest = read_manifest(folder)
    file_system, path = FileSystem.from_uri(folder)
    for shard in range(start_slot // manifest.sequences_per_shard, manifest.shards):
        with file_system.open_input_file(f"{path}/{shard_file_name(shard)}") as stream:
            num_skipped = max(start_slot - shard * manifest.sequences_per_shard, 0)
            stream.seek(min(num_skipped * manifest.stride, stream.size()))
            while record := stream.read(manifest.stride):
                yield np.frombuffer(record, manifest.dtype)


def write_sequence_chunks(
    chunks: Iterable[dict], folder: str, manifest: Manifest
) -> Iterator[list[dict]]:
    """Stream sorted sequence chunks to shard files and yield the index entries of each completed shard.

    Each shard is written to a temporary file and renamed once complete. Every task attempt writes the same bytes,
    so the write is idempotent under retries and speculative execution.
    """
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    padding = np.full(manifest.sequence_length, manifest.end_of_text, manifest.dtype)
    for shard, shard_chunks in groupby(chunks, itemgetter("shard")):
        temp_path = f"{path}/_attempt-{uuid4().hex}"
        entries = []
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for (slot, sequence), slot_group in groupby(
                shard_chunks, itemgetter("slot", "sequence")
            ):
                slot_chunks = list(slot_group)
                tokens = b"".join(chunk["tokens"] for chunk in slot_chunks)
                n_tokens = len(tokens) // padding.itemsize
                record = tokens + padding[n_tokens:].tobytes()
                index_values = (
                    slot,
                    sequence,
                    shard,
                    len(entries) * manifest.stride,
                    n_tokens,
                    zlib.crc32(record),
                )
                doc_ids = list(dict.fromkeys(chunk["doc_id"] for chunk in slot_chunks))
                entries.append(
                    dict(zip(INDEX_SCHEMA.names, index_values), doc_ids=doc_ids)
                )
                stream.write(record)
        file_system.move(temp_path, f"{path}/{shard_file_name(shard)}")
        yield entries
