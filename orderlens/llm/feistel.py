"""A keyed permutation of ``range(size)`` without a lookup table, using a Feistel network with cycle walking.

The network permutes a domain of ``a * b >= size`` integers, where ``a`` and ``b`` are close to ``sqrt(size)``
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). An out-of-range output is fed back through the
network until it is in range. The domain is only slightly larger than ``size``, so few inputs need cycle walking.
"""

import struct
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderlens.llm.expressions import integer_divide

_ROUNDS = 6
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class Permutation:
    """A permutation of ``range(size)`` determined by a 64-bit ``key``, implemented in both Spark and plain Python."""

    size: int
    key: int

    def column(self, number: Column) -> Column:
        """Return each number's permuted position as a JVM expression, with enough steps for the longest cycle walk."""
        rounds = array(
            *(
                array(*(lit(param).cast("long") for param in params))
                for params in self._rounds()
            )
        )

        def apply_round(value: Column, params: Column) -> Column:
            index, high, low = params[0], params[1], params[2]
            round_hash = shiftrightunsigned(
                xxhash64(lit(self.key).cast("long"), index, value % low), 1
            )
            return (
                value % low * high
                + (integer_divide(value, low) + round_hash % high) % high
            )

        def cycle_walk(value: Column, step: Column) -> Column:
            return when(
                (step == 1) | (value >= self.size),
                aggregate(rounds, value, apply_round),
            ).otherwise(value)

        return aggregate(
            sequence(lit(1), lit(self.longest_walk())), number.cast("long"), cycle_walk
        )

    def position_of(self, number: int) -> int:
        """Return the permuted position of a number."""
        position = self._forward(self._in_range(number))
        while position >= self.size:
            position = self._forward(position)
        return position

    def number_at(self, position: int) -> int:
        """Return the number at a permuted position; the inverse of :meth:`position_of`."""
        number = self._backward(self._in_range(position))
        while number >= self.size:
            number = self._backward(number)
        return number

    def longest_walk(self) -> int:
        """Return the maximum passes any number needs. Checks only the out-of-range values, fewer than ``sqrt(size)``."""
        _, high, low = self._rounds()[0]
        successors = {
            value: self._forward(value) for value in range(self.size, high * low)
        }
        frontier, passes = successors.keys() - successors.values(), 1
        while frontier:
            frontier, passes = {
                successors[value] for value in frontier
            } & successors.keys(), passes + 1
        return passes

    def _rounds(self) -> list[tuple[int, int, int]]:
        """Return each round's index and the moduli of the high and low halves, which swap every round."""
        high = isqrt(max(self.size - 1, 0)) + 1
        low = max(-(-self.size // high), 1)
        return [
            (index, low, high) if index % 2 else (index, high, low)
            for index in range(_ROUNDS)
        ]

    def _noise(self, index: int, half: int) -> int:
        digest = _SPARK_HASH_SEED
        for part in (self.key, index, half):
            digest = xxh64_intdigest(struct.pack("<q", part), digest)
        return digest >> 1

    def _forward(self, value: int) -> int:
        for index, high, low in self._rounds():
            left, right = divmod(value, low)
            value = right * high + (left + self._noise(index, right)) % high
        return value

    def _backward(self, value: int) -> int:
        for index, high, low in reversed(self._rounds()):
            right, mixed = divmod(value, high)
            value = (mixed - self._noise(index, right)) % high * low + right
        return value

    def _in_range(self, value: int) -> int:
        if not 0 <= value < self.size:
            raise ValueError(f"{value} is outside range({self.size}).")
        return value
