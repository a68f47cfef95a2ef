"""Helpers that prevent repeated evaluation of an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_pushdown(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown of downstream filters on the resulting column.

    The optimizer would otherwise push those filters down and inline an expensive expression at every reference.
    It does not push filters on a generator's output, so the value is wrapped in a single-row ``explode``.
    """
    return F.explode(F.array(value))
