"""Order-dependent operations that avoid moving a large table or a hot key into a single partition."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playlens.functions.chance import DEFAULT_SEED
from playlens.session import materialize, parallelism

# Inputs with at most this many rows use a plain per-key window, regardless of skew.
ROWS_PER_WINDOW = 200_000
SLICES_PER_TASK = 4
SAMPLE_PER_SLICE = 100

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
ROW_BITS = 33

# Limit histograms collected to the driver to about 2^14 buckets.
_HISTOGRAM_BITS = 14


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)


def item_at(index: Column, values: Iterable[int]) -> Column:
    """Look up ``index`` in a short list of integers embedded in the query plan as an array literal."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")[
        index.cast("int")
    ]


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add consecutive row numbers.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"task": F.spark_partition_id(), output_col: row_index_in_partition()}
        )
    )
    partition_sizes = dict(sorted_df.groupBy("task").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    return sorted_df.withColumn(
        output_col, F.col(output_col) + item_at(F.col("task"), offsets)
    ).drop("task")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``, for small reports. Each task keeps only its top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def is_among_smallest(df: DataFrame, key: Column, n: int) -> Column:
    """Return a predicate matching the ``n`` rows with the smallest ``key``, which must be a unique ``bigint``.

    A sort with a limit would shuffle ``n`` rows from every partition into one. Instead, successively finer
    histograms locate the threshold. This scales to any ``n`` and lets the scan skip data above the threshold.
    """
    if n <= 0:
        return F.lit(False)
    n_in_range, low, high = df.agg(F.count("*"), F.min(key), F.max(key)).first()
    while n < n_in_range and low < high:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        buckets = df.filter(key.between(low, high)).groupBy(F.shiftright(key, shift))
        histogram = iter(
            sorted(buckets.agg(F.count("*"), F.min(key), F.max(key)).collect())
        )
        _, n_in_range, low, high = next(histogram)
        while n > n_in_range:
            n -= n_in_range
            _, n_in_range, low, high = next(histogram)
    return key <= F.lit(high)


def quantile_boundaries(
    df: DataFrame, n_rows: int, order_col: str, n_slices: int
) -> list[float]:
    """Return the values of ``order_col`` that split ``n_rows`` rows into slices of roughly equal size.

    Quantiles are estimated from a sample because a single task has to merge the summaries of all partitions.
    """
    sample_df = df.select(order_col).sample(
        min(SAMPLE_PER_SLICE * n_slices / max(n_rows, 1), 1.0), seed=DEFAULT_SEED
    )
    probabilities = F.expr(
        f"array({', '.join(f'{i / n_slices!r}D' for i in range(1, n_slices + 1))})"
    )
    quantiles = sample_df.agg(
        F.percentile_approx(
            F.col(order_col).cast("double"), probabilities, 100 * n_slices
        )
    ).first()[0]
    return sorted(set((quantiles or [])[:-1]))


def with_slice(
    df: DataFrame, order_col: str, cuts: Sequence[float], output_col: str
) -> DataFrame:
    """Add the index of the slice containing ``order_col``, using ``cuts`` as inclusive upper bounds."""
    if not cuts:
        return df.withColumn(output_col, F.lit(0))
    lower_bounds = [math.nextafter(cut, math.inf) for cut in cuts]
    bucketizer = Bucketizer(
        splits=[-math.inf, *lower_bounds, math.inf],
        inputCol=order_col,
        outputCol=output_col,
    )
    return bucketizer.transform(df).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def window_boundaries(df: DataFrame, order_col: str) -> list[float]:
    """Return boundaries that split ``order_col`` into several slices per task, or an empty list for small inputs."""
    n_rows = df.count()
    n_slices = SLICES_PER_TASK * parallelism(df.sparkSession)
    return (
        quantile_boundaries(df, n_rows, order_col, n_slices)
        if n_rows > ROWS_PER_WINDOW
        else []
    )


def with_running_max(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    cuts: Sequence[float],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``value_col`` per key, including the current row. Nulls in ``order_col`` sort first.

    ``cuts`` splits ``order_col`` into slices to spread hot keys across tasks. Each slice of a key is seeded with
    an extra row holding the maximum of that key's preceding slices.
    """
    if not cuts:
        return df.withColumn(
            output_col,
            F.max(value_col).over(_cumulative_window(key_cols, [order_col], 0)),
        )

    sliced_df = with_slice(df, order_col, cuts, "slice")
    prefix_max_df = (
        sliced_df.groupBy(*key_cols, "slice")
        .agg(F.max(value_col).alias(value_col))
        .withColumn(
            value_col,
            F.max(value_col).over(_cumulative_window(key_cols, ["slice"], -1)),
        )
        .filter(F.col(value_col).isNotNull())
    )
    return (
        sliced_df.withColumn("is_input", F.lit(True))
        .unionByName(
            prefix_max_df.withColumn("is_input", F.lit(False)), allowMissingColumns=True
        )
        .withColumn(
            output_col,
            F.max(value_col).over(
                _cumulative_window([*key_cols, "slice"], ["is_input", order_col], 0)
            ),
        )
        .filter("is_input")
        .drop("slice", "is_input")
    )


def _cumulative_window(
    key_cols: Sequence[str], order_by: Sequence[str], end_offset: int
) -> WindowSpec:
    return (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end_offset)
    )
