"""Deterministic pseudo-random values derived from a row id.

``rand()`` depends on a row's position in its partition, so a task retry or a second scan can produce
different values. A seeded hash of the id is reproducible regardless of partitioning or recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1


def random_int64(row_id: Column, seed: int) -> Column:
    """Return a random 64-bit integer. Distinct ``bigint`` ids never collide."""
    return F.xxhash64(F.lit(seed), row_id)


def uniform(row_id: Column, seed: int) -> Column:
    """Return a uniform random value in [0, 1)."""
    return F.shiftrightunsigned(random_int64(row_id, seed), 11) / float(2**53)


def random_index(count: int | Column, row_id: Column, seed: int) -> Column:
    """Return a random integer from 0 to ``count - 1``."""
    return F.pmod(random_int64(row_id, seed), F.lit(count))


def random_vector(row_id: Column, length: int, scale: float, seed: int) -> Column:
    """Return an array of ``length`` uniform random values between ``-scale`` and ``scale``."""
    return F.array(
        *(
            (2 * uniform(F.xxhash64(row_id, F.lit(j)), seed) - 1) * scale
            for j in range(length)
        )
    )


def summable_hash(*columns: Column | str) -> Column:
    """Return a row hash that can be summed without overflow to give an order-independent checksum."""
    return F.xxhash64(*columns).cast("decimal(28, 0)")
