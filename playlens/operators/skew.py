"""Salted joins for skewed keys: a hit song or a shared account can make up a third of all rows.

Rows with a hot key are distributed across several salt values, and the matching row on the other side is
replicated for each salt. Adaptive query execution (AQE) only handles skew for partitions of hundreds of
megabytes, and never for a side that is cached or in a stateful stream.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import chance
from playlens.session import estimate_size_bytes, parallelism, will_be_broadcast

# Approximate maximum number of rows per salt value. The number of salts per key is capped at MAX_SALTS.
ROWS_PER_SALT = 50_000
MAX_SALTS = 2**20

# Only the most frequent keys are salted, to bound the hot key list. Any other key has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Sampling fraction for hot key detection, which is skipped if the input is too small for skew to matter.
SAMPLE_SHARE = 0.002
NEGLIGIBLE_BYTES = 2 * 2**20

# Maximum table size for a broadcast hint, based on the row count and including hash table overhead.
BROADCAST_BYTES = 128 * 2**20
_HASH_TABLE_BYTES_PER_ROW = 64

# Target number of rows per partition for tasks that build a hash table.
ROWS_PER_HASH_TABLE = 400_000

_SALT_SEED = -1


@dataclass(frozen=True)
class Salting:
    """Salting configuration for the column ``key``. ``hot`` maps each hot key's hash to its number of salts."""

    key: str
    hot: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: DataFrame, key: str) -> Salting:
        """Detect hot keys from a table of ``n_rows`` per value of ``key``."""
        frequent = counts.filter(F.col("n_rows") > ROWS_PER_SALT).select(
            F.xxhash64(key), "n_rows"
        )
        hot_keys = frequent.orderBy(F.desc("n_rows")).limit(MAX_HOT_KEYS).collect()
        return cls(
            key,
            {key_hash: _compute_salt_count(n_rows) for key_hash, n_rows in hot_keys},
        )

    @classmethod
    def from_sample(cls, rows: DataFrame, key: str) -> Salting:
        """Detect hot keys from a sample of ``rows``. The sample only affects partitioning, not which rows are kept."""
        if is_too_small_for_skew(rows):
            return cls(key)
        sample = rows.select(key).sample(SAMPLE_SHARE, seed=chance.DEFAULT_SEED)
        return cls.from_counts(
            sample.groupBy(key).agg((F.count("*") / SAMPLE_SHARE).alias("n_rows")), key
        )

    @property
    def columns(self) -> list[str]:
        """The columns to use as partition and join keys."""
        return [self.key, self._salt] if self.hot else [self.key]

    def spread(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Assign each row one of its key's salts, derived from ``row_id`` so that retries are deterministic."""
        if not self.hot:
            return rows
        return rows.withColumn(
            self._salt,
            chance.random_index(self._n_salts(), F.col(row_id), _SALT_SEED).cast("int"),
        )

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.hot:
            return table
        return table.withColumn(
            self._salt, F.explode(F.sequence(F.lit(0), self._n_salts() - 1))
        )

    def join(
        self, rows: DataFrame, row_id: str, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted ``rows.join(table, key, how)``. Supports inner and left joins."""
        return (
            self.spread(rows, row_id)
            .join(self.copy(table), self.columns, how)
            .drop(self._salt)
        )

    @property
    def _salt(self) -> str:
        return f"{self.key}_salt"

    def _n_salts(self) -> Column:
        by_n_salts = defaultdict(list)
        for key_hash, n_salts in self.hot.items():
            by_n_salts[n_salts].append(f"{key_hash}L")
        cases = (
            f"WHEN xxhash64({self.key}) IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in by_n_salts.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def join_lookup_tables(
    rows: DataFrame,
    row_id: str,
    tables: Mapping[str, DataFrame],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` with ``tables``, which maps each join key to a lookup table that is unique on that key.

    Hot keys in ``rows`` are salted unless Spark will broadcast the lookup table. Pass ``like`` to detect them
    from a DataFrame that has a similar key distribution and is cheaper to read.
    """
    joined = rows
    sample_source = rows if like is None else like
    for key, table in tables.items():
        salting = (
            Salting(key)
            if will_be_broadcast(table)
            else Salting.from_sample(sample_source, key)
        )
        joined = salting.join(joined, row_id, table, how)
    return joined


def hash_join_lookup_tables(
    rows: DataFrame, row_id: str, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Like :func:`join_lookup_tables`, using :func:`hash_join`. Suits large inputs with cheap-to-count ``tables``."""
    joined = rows
    for key, table in tables.items():
        if will_be_broadcast(table) or is_too_small_for_skew(rows):
            joined = joined.join(table, key, how)
        else:
            salting = Salting.from_sample(rows, key)
            joined = hash_join(
                salting.spread(joined, row_id),
                salting.copy(table),
                table.count(),
                salting.columns,
                how,
            )
            joined = joined.drop(*salting.columns[1:])
    return joined


def hash_join(
    rows: DataFrame, table: DataFrame, n_table_rows: int, keys: list[str], how: str
) -> DataFrame:
    """Shuffle hash join ``rows`` with bounded partitions of ``table``, avoiding a sort-merge join's sort and spill.

    Uses only as many partitions as the cores and size bound require, since adjacent rows compress better together.
    """
    n_parts = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_table_rows / ROWS_PER_HASH_TABLE),
    )
    return rows.repartition(n_parts, *keys).join(
        table.repartition(n_parts, *keys).hint("shuffle_hash"), keys, how
    )


def repartition_for_hash_join(
    rows: DataFrame, n_rows: int, keys: list[str]
) -> DataFrame:
    """Repartition by ``keys``, splitting ``n_rows`` into partitions that each fit in a hash table."""
    return rows.repartition(
        max(parallelism(rows.sparkSession), math.ceil(n_rows / ROWS_PER_HASH_TABLE)),
        *keys,
    )


def is_too_small_for_skew(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is too small for skew to matter."""
    return estimate_size_bytes(rows) <= NEGLIGIBLE_BYTES


def fits_broadcast(n_rows: int, bytes_per_row: float = 0) -> bool:
    """Return whether ``n_rows`` rows are safe to broadcast. ``bytes_per_row`` covers string and array data."""
    return n_rows * (bytes_per_row + _HASH_TABLE_BYTES_PER_ROW) <= BROADCAST_BYTES


def broadcast_if_small(
    table: DataFrame, n_rows: int, bytes_per_row: float = 0
) -> DataFrame:
    """Add a broadcast hint to a table of at most ``n_rows`` rows if it fits; otherwise return it unchanged."""
    return F.broadcast(table) if fits_broadcast(n_rows, bytes_per_row) else table


def _compute_salt_count(n_rows: float) -> int:
    """Return the salt count, rounded up to a power of two so that even many hot keys need few CASE branches."""
    return min(2 ** math.ceil(math.log2(n_rows / ROWS_PER_SALT)), MAX_SALTS)
