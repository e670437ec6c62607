"""Deterministic pseudorandom values derived from a seed and a row's key.

`rand` and `randomSplit` depend on partitioning and row order, so a task retry or a different file
layout would move rows between the train and test sets. Hashing the key keeps the split stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def choice(num_options: int, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed int from 0 to `num_options - 1`, inclusive."""
    return F.floor(uniform(seed, *keys) * num_options).cast("int")
