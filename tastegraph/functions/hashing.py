"""Seeded hashes that give repeatable pseudo-random orders and MinHash permutations.

``xxhash64`` is a JVM built-in, so these stay inside whole-stage code
generation.  Values are hashed in their native types (a timestamp as its
microseconds), so the result depends neither on partitioning nor on the
session time zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit hash of ``seed`` and the given columns.

    ``xxhash64`` skips nulls, so a bit mask of which inputs are null is
    hashed too; rows differing only in where a null sits hash apart.
    """
    columns = [_col(c) for c in cols]
    mask = reduce(lambda acc, ic: acc + F.when(ic[1].isNull(), F.lit(1 << ic[0])).otherwise(F.lit(0)),
                  enumerate(columns), F.lit(0))
    return F.xxhash64(F.lit(int(seed)), mask, *columns)


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A repeatable pseudo-random double in [0, 1) from a seeded hash."""
    return F.shiftrightunsigned(seeded_hash(seed, *cols), 11).cast("double") / F.lit(float(1 << 53))


def seeded_index(seed: int, modulus: Column, *cols: Column | str) -> Column:
    """A repeatable pseudo-random integer in [0, modulus)."""
    return F.pmod(F.shiftrightunsigned(seeded_hash(seed, *cols), 1), modulus)
