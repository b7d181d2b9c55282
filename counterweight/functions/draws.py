"""Deterministic, hash-based random values.

Spark's ``rand`` and ``sample`` depend on partitioning, so a task retry or a different file order
can change the result. Hashing the row key gives the same value regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform double in [0, 1), independent for each seed, salt and key combination."""
    bits = xxhash64(lit(f"{seed}|{salt}"), *keys)
    return shiftrightunsigned(bits, 64 - MANTISSA_BITS) / float(2**MANTISSA_BITS)


def uniform_int(
    bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniform integer from 0 to ``bound - 1``, inclusive."""
    return floor(uniform(seed, salt, *keys) * bound)
