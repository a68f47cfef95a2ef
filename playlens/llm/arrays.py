"""Array expression helpers whose cost scales near-linearly with document length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Sum an integer array; return 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log n passes, doubling the stride each pass (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(
                F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
            ),
            array,
            scan_step,
        )

    return let(values, scan)
