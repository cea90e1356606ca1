"""Run vectorized code over a partition's texts in batches of bounded size."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderlens.llm.expressions import null_to_empty

T = TypeVar("T")

SEPARATOR, LOWER, UPPER, DIGIT = range(4)

# Small enough that the arrays derived from a slice fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, which unlike a string can be passed to Python even if it is not valid UTF-8."""
    return null_to_empty(text).cast("binary")


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each exceeding ``max_bytes`` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start_indices = np.flatnonzero(
        np.diff(end_offsets // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, start_indices, [*start_indices[1:], len(texts)])


def map_texts(
    text: Column | str, batch_fn: Callable[[list[bytes]], Sequence], return_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It takes a list of UTF-8 texts and returns one ``return_type`` value each."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(batch_fn(texts[batch_slice].to_pylist()), arrow_type)
            for batch_slice in iter_batch_slices(texts, _SLICE_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return map_batch(to_utf8_bytes(text))


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a model of bounded size and return a function that lazily loads and caches it in a task.

    The model's classes are serialized with it, so executors do not need this package installed.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def load() -> T:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return load


def decode(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode(errors="replace")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of (range index, position)."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
    )


class RollingHash:
    """Polynomial rolling hash that hashes any range of an integer array in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(values), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * inverse_powers, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._powers[starts])


class Tokens:
    """The alphanumeric tokens in a batch of texts, stored as arrays with one entry per token.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts, where text ``i`` begins at
    ``text_starts[i]``. ``owner`` is each token's text index, and ``first_token[i]`` is the first token of text ``i``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer(
            "".join(f"{text}\n" for text in texts).encode("utf-32-le"), np.uint32
        )
        self._alphabet = [
            *range(128),
            *np.flatnonzero(np.bincount(self.codes[self.codes >= 128])).tolist(),
        ]
        self.classes = self.translate(_character_class, np.uint8)
        boundaries = np.flatnonzero(np.diff(self.classes != SEPARATOR, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.first_token = np.searchsorted(self.starts, self.text_starts)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first_token))

    def __len__(self) -> int:
        return len(self.starts)

    def translate(
        self, char_to_int: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Map every character to an integer, calling ``char_to_int`` once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            char_to_int(chr(code)) for code in self._alphabet
        ]
        return lookup_table.take(self.codes)

    def lower_case_hashes(self) -> RollingHash:
        """Return a case-insensitive rolling hash over the characters."""
        return RollingHash(self.translate(lambda character: ord(character.lower()[0])))

    def shapes(self) -> np.ndarray:
        """Encode the classes of each token's first and last character as an integer below 16."""
        return self.classes[self.starts] * 4 + self.classes[self.ends - 1]

    def gap_ends(self) -> np.ndarray:
        """Return the end offset of the separators after each token: the next token's start or the end of the text."""
        return np.minimum(
            np.append(self.starts, len(self.codes))[1:],
            self.text_starts[self.owner + 1],
        )


def _character_class(character: str) -> int:
    if character.isdigit():
        return DIGIT
    if character.isupper():
        return UPPER
    return LOWER if unicodedata.category(character)[0] in "LM" else SEPARATOR
