"""Vector arithmetic on short ``array<double>`` columns.

The rank is known when the plan is built, so expressions are unrolled. Unlike higher-order array
functions, unrolled expressions support whole-stage code generation.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def has_finite_prefix(vector: Column, rank: int) -> Column:
    """Check whether ``vector`` starts with ``rank`` finite values. Never returns null."""
    return F.coalesce(
        reduce(operator.and_, (is_finite(F.get(vector, j)) for j in range(rank))),
        F.lit(False),
    )


def components(vector: Column, rank: int, prefix: str = "f") -> list[Column]:
    """Return one column per component, named ``f0``, ``f1`` and so on by default."""
    return [F.get(vector, j).alias(f"{prefix}{j}") for j in range(rank)]


def dot(left: Column, right: Column, rank: int) -> Column:
    return reduce(operator.add, (F.get(left, j) * F.get(right, j) for j in range(rank)))


def squared_distance(left: Column, right: Column, rank: int) -> Column:
    diffs = (F.get(left, j) - F.get(right, j) for j in range(rank))
    return reduce(operator.add, (diff * diff for diff in diffs))
