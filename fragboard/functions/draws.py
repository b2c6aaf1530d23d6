"""Deterministic pseudorandom values derived only from a seed and row keys.

Spark's ``rand`` depends on a row's position in its partition, so task retries or repartitioning
can change its output. These values are hash-based and reproducible on any cluster.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from fragboard.functions.ids import uuid_from_bits

_DOUBLE_BITS = 53
_FEISTEL_PASSES = 3


@dataclass(frozen=True)
class Draws:
    """A pseudorandom stream. Streams with a different seed or purpose are independent."""

    seed: int
    purpose: str

    def stream(self, purpose: str) -> "Draws":
        """Derive an independent substream."""
        return Draws(self.seed, f"{self.purpose}/{purpose}")

    def bits(self, *keys: Column | str) -> Column:
        """Return a uniform signed 64-bit integer for each combination of ``keys``."""
        return xxhash64(xxhash64(lit(f"{self.seed}/{self.purpose}")), *keys)

    def below(self, bound: int, *keys: Column | str) -> Column:
        """Return a uniform integer in ``[0, bound)``."""
        return pmod(self.bits(*keys), lit(bound))

    def uniform(self, *keys: Column | str) -> Column:
        """Return a uniform double in ``(0, 1]``."""
        return (
            shiftrightunsigned(self.bits(*keys), 64 - _DOUBLE_BITS) + 1
        ) / 2.0**_DOUBLE_BITS

    def normal(self, *keys: Column | str) -> Column:
        """Return a standard normal double using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.stream("radius").uniform(*keys)))
        return radius * cos(2 * math.pi * self.stream("angle").uniform(*keys))

    def uuid(self, *keys: Column | str) -> Column:
        """Return a lowercase UUID v4. Cheap to compute, but not cryptographically secure."""
        return uuid_from_bits(
            self.stream("high").bits(*keys), self.stream("low").bits(*keys)
        )

    def permuted_cell(
        self, row: Column, column: Column, shape: tuple[int, int], *keys: Column | str
    ) -> tuple[Column, Column]:
        """Return a cell's coordinates under a random permutation of a grid of the given ``shape``.

        Uses a Feistel network: each step shifts one coordinate by a hash of the other. This is
        invertible, so cells never collide. Each value of ``keys`` has its own permutation.
        """
        num_rows, num_columns = shape
        for step in range(_FEISTEL_PASSES):
            column_rng = self.stream(f"across {step}")
            row_rng = self.stream(f"down {step}")
            column = (column + column_rng.below(num_columns, *keys, row)) % num_columns
            row = (row + row_rng.below(num_rows, *keys, column)) % num_rows
        return row, column
