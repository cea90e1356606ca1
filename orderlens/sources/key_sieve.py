"""Filter a large table by key, using a broadcast bitmap to avoid shuffling non-matching rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderlens.sources.scratch import materialize

# Maximum number of 64-bit words to broadcast. With two million keys, the false positive rate is 3%.
MAX_BITMAP_WORDS = 2**20


class KeyBitmapFilter:
    """A single-hash Bloom filter over ``keys`` that prefilters a table's rows without a shuffle.

    The bitmap size is bounded. More keys send more false positives to the exact join, but never change the result.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys
        key_hash = xxhash64(*keys.columns)
        self._word = pmod(shiftright(key_hash, 6), lit(MAX_BITMAP_WORDS))
        self._bit = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        keys_by_word = keys.groupBy(self._word.alias("sieve_word"))
        self._words = materialize(
            keys_by_word.agg(bit_or(self._bit).alias("sieve_bits"))
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus possible false positives."""
        return self._sift(df, "left_semi") if self._hashes_alike(df) else df

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that the bitmap rejects, the complement of :meth:`candidates`."""
        return (
            self._sift(df, "left_anti")
            if self._hashes_alike(df)
            else df.filter(lit(False))
        )

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key (semi join)."""
        return self.candidates(df).join(self._keys, self._keys.columns, "left_semi")

    def without_keys(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match no key (anti join)."""
        return self.ruled_out(df).unionByName(
            self.candidates(df).join(self._keys, self._keys.columns, "left_anti")
        )

    def _hashes_alike(self, df: DataFrame) -> bool:
        """Check that the key column types match, since equal values of different types hash differently."""
        return set(self._keys.dtypes) <= set(df.dtypes)

    def _sift(self, df: DataFrame, join_type: str) -> DataFrame:
        is_bit_set = (self._word == col("sieve_word")) & (
            col("sieve_bits").bitwiseAND(self._bit) != 0
        )
        return df.join(broadcast(self._words), is_bit_set, join_type)
