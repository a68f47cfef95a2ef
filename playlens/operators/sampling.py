"""Random samples and splits that are deterministic for a given seed, regardless of partitioning or task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import chance
from playlens.operators.ordering import is_among_smallest
from playlens.operators.triplets import plays


def sample_bernoulli(
    df: DataFrame, row_id: str, fraction: float, seed: int
) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    return df.filter(chance.uniform(F.col(row_id), seed) < fraction)


def split_holdout(
    df: DataFrame, row_id: str, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, where the holdout is the :func:`sample_bernoulli` sample."""
    is_holdout = chance.uniform(F.col(row_id), seed) < fraction
    return df.filter(~is_holdout), df.filter(is_holdout)


def about(
    df: DataFrame, row_id: str, expected_size: float, seed: int, total_col: str
) -> DataFrame:
    """Sample ``expected_size`` rows on average, adding the input row count as column ``total_col``."""
    total = df.count()
    sample = sample_bernoulli(df, row_id, expected_size / max(total, 1), seed)
    return sample.withColumn(total_col, F.lit(total).cast("bigint"))


def build_exact_sample_filter(
    df: DataFrame, row_id: str, sample_size: int, seed: int
) -> Column:
    """Build a predicate matching exactly ``sample_size`` random rows. ``row_id`` must be a unique ``bigint``."""
    return is_among_smallest(df, chance.random_int64(F.col(row_id), seed), sample_size)


def with_split(df: DataFrame, row_id: str, n_splits: int, seed: int) -> DataFrame:
    """Add a ``split_no`` column that randomly assigns rows to disjoint splits in one pass."""
    return df.withColumn(
        "split_no", chance.random_index(n_splits, F.col(row_id), seed).cast("int")
    )


def aggregate_split_totals(triplets: DataFrame, n_splits: int, seed: int) -> DataFrame:
    """Return row and play counts per random split, including empty splits, with the total plays across all splits."""
    split_df = with_split(triplets, "triplet_id", n_splits, seed)
    rows = split_df.select("split_no", F.lit(1).alias("n_rows"), plays().alias("plays"))
    zero_rows = triplets.sparkSession.range(n_splits, numPartitions=1).selectExpr(
        "int(id)", "0", "0"
    )
    totals = (
        rows.union(zero_rows)
        .groupBy("split_no")
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "plays")))
    )
    summary = totals.agg(
        F.collect_list(F.struct("*")).alias("splits"),
        F.sum("plays").alias("total_plays"),
    )
    return summary.select(F.inline(F.sort_array("splits")), "total_plays")
