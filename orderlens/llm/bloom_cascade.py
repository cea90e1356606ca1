"""Exact set membership from a cascade of Bloom filters, built and tested with DataFrame functions only.

Level 0 holds the listed keys. Level 1 holds the unlisted keys that level 0 wrongly accepts, level 2 the listed keys
that level 1 wrongly accepts, and so on until a level makes no mistake (Larisch et al., "CRLite", 2017). A key is
listed if an odd number of levels in a row accept it. The answer is exact for every key of the universe that the
cascade was built over, at a few bytes per listed key, and it takes no join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    conv,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

from orderlens.llm.expressions import let
from orderlens.sources.scratch import materialize, scratch_scope

# Levels that err on half of the keys would be smallest, but each level costs a job.
_LATER_LEVEL_HASHES = 4


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter. Its ``depth`` seeds the hashes, so that levels err independently."""

    depth: int
    hashes: int
    bits: bytes

    def accepts(self, key: Column) -> Column:
        """Whether all bits of the key are set. Probing stops at the first clear one."""

        def is_set(position: Column) -> Column:
            byte = substring(lit(self.bits), shiftright(position, 3) + 1, 1)
            return getbit(conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

        probes = sequence(lit(1), lit(self.hashes))
        return forall(
            probes,
            lambda probe: let(
                _position(key, self.depth, probe, 8 * len(self.bits)), is_set
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    """Levels that alternately hold listed keys and false positives."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed. A null key is not."""
        listed = lit(False)
        for level in reversed(self.levels):
            listed = level.accepts(key) & ~listed
        return key.isNotNull() & listed


@scratch_scope()
def build_cascade(
    listed: DataFrame, universe: DataFrame, max_level_bytes: int = 32 << 20
) -> BloomCascade:
    """The cascade for the ``key`` column of ``listed``, exact for the ``key`` column of ``universe``.

    Null and repeated keys are ignored, and an empty list gives a cascade that contains nothing. The universe
    is scanned twice and only its keys that pass level 0 are shuffled. Only bits reach the application: a list
    whose first level would exceed ``max_level_bytes`` (some ten million keys by default) is refused, and has
    to be split into several cascades. Each level's keys are stored, so the work shrinks from level to level.
    """
    listed = materialize(listed.select("key").dropna().distinct())
    universe = universe.select("key").dropna()
    count = listed.count()
    if not count:
        return BloomCascade(())
    # With this many hashes, level 0 lets through about as many unlisted keys as there are listed ones.
    ratio = universe.agg(approx_count_distinct("key")).first()[0] / count
    levels = [
        _build_level(listed, count, 0, round(math.log2(max(ratio, 2))), max_level_bytes)
    ]
    suspects = universe.filter(levels[0].accepts(col("key"))).withColumn(
        "listed", lit(False)
    )
    both = (
        suspects.union(listed.withColumn("listed", lit(True)))
        .groupBy("key")
        .agg(F.max("listed").alias("listed"))
    )
    held = listed
    mistaken = materialize(both.filter(~col("listed")).select("key"))
    while count := mistaken.count():
        levels.append(
            _build_level(
                mistaken, count, len(levels), _LATER_LEVEL_HASHES, max_level_bytes
            )
        )
        held, mistaken = mistaken, materialize(
            held.filter(levels[-1].accepts(col("key")))
        )
    return BloomCascade(tuple(levels))


def _position(key: Column, depth: int, probe: Column, bit_count: int) -> Column:
    return pmod(xxhash64(lit(depth), probe, key), lit(bit_count)).cast("int")


def _build_level(
    keys: DataFrame, count: int, depth: int, hashes: int, max_bytes: int
) -> BloomLevel:
    size = 8 * math.ceil(count * hashes / math.log(2) / 64)
    if size > max_bytes:
        raise ValueError(
            f"{count} keys need a filter of {size} bytes, more than the {max_bytes} allowed."
        )
    positions = array(
        *(
            _position(col("key"), depth, lit(probe + 1), 8 * size)
            for probe in range(hashes)
        )
    )
    bit = call_function("shiftleft", lit(1).cast("long"), col("position") % 64)
    words = (
        keys.select(explode(positions).alias("position"))
        .groupBy(shiftright("position", 6))
        .agg(bit_or(bit))
    )
    bits = bytearray(size)
    for index, word in words.collect():
        bits[8 * index : 8 * index + 8] = word.to_bytes(8, "little", signed=True)
    return BloomLevel(depth, hashes, bytes(bits))
