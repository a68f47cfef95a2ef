"""Distribute weights to the sharded samples each round, so that the samples are shuffled only once.

A feature's ``weights`` array holds its factors, optionally followed by optimiser state. Weights are broadcast or
joined depending on the number of features; both strategies use the same arithmetic.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators import skew
from playlens.operators.fm.descent import WeightLookup, report_schema
from playlens.session import parallelism, materialize_as_parquet

# The task count scales with the data. Each task trains its shards in batches capped by both shard and entry count.
ENTRIES_PER_TASK = 2_000_000
SHARDS_AT_ONCE = 256
ENTRIES_PER_BATCH = 600_000

# Maximum feature count for broadcasting the weights. Larger weight tables are joined instead.
BROADCAST_FEATURES = 500_000

# Computes a report from shards and a weight lookup; see :mod:`playlens.operators.fm.descent`.
DescentFn = Callable[[pa.ListArray, WeightLookup], pa.RecordBatch]

# Computes new weights from columns of current weights and summed deltas. Columns are NumPy arrays or Spark Columns.
UpdateRule = Callable[[Sequence, Sequence], Sequence]


class WeightStore(ABC):
    """Holds the weights and the cached sample ``entries``, which need a ``shard`` column. Use as a context manager."""

    _cached: Sequence[DataFrame]

    @staticmethod
    def beside(
        entries: DataFrame,
        n_entries: int,
        n_shards: int,
        weights: DataFrame,
        factors: int,
    ) -> WeightStore:
        n_tasks = max(
            min(parallelism(entries.sparkSession), n_shards),
            math.ceil(n_entries / ENTRIES_PER_TASK),
            1,
        )
        n_features, width = weights.agg(F.count("*"), F.max(F.size("weights"))).first()
        store_cls = (
            _BroadcastWeights if n_features <= BROADCAST_FEATURES else _JoinedWeights
        )
        return store_cls(entries, weights, n_tasks, factors, width or factors)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for df in self._cached:
            df.unpersist()

    @abstractmethod
    def update(
        self, descent_fn: DescentFn, update_rule: UpdateRule
    ) -> tuple[float, float]:
        """Run one round and return the ``train_excess`` and ``valid_excess`` totals."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current ``feature_ix, weights`` table."""


class _BroadcastWeights(WeightStore):
    """Store for small models: each round broadcasts all weights and collects the summed deltas."""

    def __init__(
        self,
        entries: DataFrame,
        weights: DataFrame,
        n_tasks: int,
        factors: int,
        width: int,
    ) -> None:
        matched = entries.join(F.broadcast(weights), "feature_ix", "left_semi")
        self._shards = _group_by_shard(
            matched.repartition(n_tasks, "shard"), "shard"
        ).persist()
        self._factors = factors
        collected = weights.toArrow().sort_by("feature_ix")
        self._cached = [self._shards]
        self._features = collected["feature_ix"].to_numpy()
        self._values = _as_matrix(collected, width)
        self._reports_are_few = n_tasks * collected.num_rows <= BROADCAST_FEATURES

    def update(
        self, descent_fn: DescentFn, update_rule: UpdateRule
    ) -> tuple[float, float]:
        features = self._features
        values = self._values[:, : self._factors].copy()
        if not len(features):
            return 0.0, 0.0

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _compute_reports(batches, descent_fn, features, values)

        reports = self._shards.mapInArrow(
            process_partition, report_schema(self._factors)
        )
        report = (
            reports if self._reports_are_few else _sum_by_feature(reports)
        ).toArrow()
        feature_ix, train_excess, valid_excess, *deltas = (
            column.to_numpy() for column in report.columns
        )
        delta_sums = [
            np.bincount(features.searchsorted(feature_ix), delta, len(features))
            for delta in deltas
        ]
        self._values = np.stack(update_rule(self._values.T, delta_sums), axis=1)
        return float(train_excess.sum()), float(valid_excess.sum())

    def table(self) -> DataFrame:
        vectors = pa.FixedSizeListArray.from_arrays(
            self._values.ravel(), self._values.shape[1]
        )
        columns = {
            "feature_ix": self._features,
            "weights": vectors.cast(pa.list_(pa.float64())),
        }
        return self._shards.sparkSession.createDataFrame(pa.table(columns))


class _JoinedWeights(WeightStore):
    """Store for models of any size: each round joins shard groups to the weights they use and writes a new table.

    A feature's weights are sent once per shard group (``lot``), regardless of how many samples use the feature.
    """

    def __init__(
        self,
        entries: DataFrame,
        weights: DataFrame,
        n_tasks: int,
        factors: int,
        width: int,
    ) -> None:
        bucketed = entries.withColumn(
            "lot", F.pmod(F.xxhash64("shard"), F.lit(n_tasks))
        )
        matched = skew.join_lookup_tables(
            bucketed, "sample_id", {"feature_ix": weights.select("feature_ix")}
        )
        self._shards = _group_by_shard(
            matched.repartition(n_tasks, "lot"), "lot", "shard"
        ).persist()
        group_features = self._shards.select(
            "lot", F.explode("entries.feature_ix").alias("feature_ix")
        ).distinct()
        self._uses = (
            group_features.toDF(*group_features.columns)
            .repartition(n_tasks, "feature_ix")
            .persist()
        )
        # Materialize the cache, since the planner cannot see its partitioning until it is populated.
        self._uses.count()
        self._table, self._factors, self._width, self._cached = (
            weights,
            factors,
            width,
            [self._uses, self._shards],
        )

    def update(
        self, descent_fn: DescentFn, update_rule: UpdateRule
    ) -> tuple[float, float]:
        factors = self._factors

        def process_group(shards: pa.Table, lookup: pa.Table) -> pa.Table:
            lookup = lookup.sort_by("feature_ix")
            reports = _compute_reports(
                shards.to_batches(),
                descent_fn,
                lookup["feature_ix"].to_numpy(),
                _as_matrix(lookup, factors),
            )
            return pa.Table.from_batches(reports)

        group_weights = self._uses.join(
            self._table.withColumn("weights", F.slice("weights", 1, factors)),
            "feature_ix",
        )
        reports = (
            self._shards.groupBy("lot")
            .cogroup(group_weights.groupBy("lot"))
            .applyInArrow(process_group, report_schema(factors))
        )
        deltas = [F.coalesce(f"change{f}", F.lit(0.0)) for f in range(factors)]
        new_weights = F.array(
            *update_rule([F.col("weights")[i] for i in range(self._width)], deltas)
        )
        joined = self._table.join(_sum_by_feature(reports), "feature_ix", "left")
        updated = materialize_as_parquet(
            joined.select(
                "feature_ix",
                new_weights.alias("weights"),
                "train_excess",
                "valid_excess",
            )
        )
        self._table = updated.select("feature_ix", "weights")
        train_excess, valid_excess = updated.agg(
            F.sum("train_excess"), F.sum("valid_excess")
        ).first()
        return train_excess or 0.0, valid_excess or 0.0

    def table(self) -> DataFrame:
        return self._table


def _group_by_shard(entries: DataFrame, *keys: str) -> DataFrame:
    """Aggregate to one row per shard. Shard size is bounded, and this transfers to Python far faster than entry rows."""
    fields = [
        "sample_id",
        "feature_ix",
        *entries.drop(*keys, "sample_id", "feature_ix").columns,
    ]
    sorted_entries = F.sort_array(F.collect_list(F.struct(*fields))).alias("entries")
    return entries.groupBy(*keys).agg(sorted_entries).sortWithinPartitions(*keys)


def _compute_reports(
    batches: Iterable[pa.RecordBatch],
    descent_fn: DescentFn,
    features: np.ndarray,
    values: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["entries"].offsets.to_numpy().astype(np.int64)
        start = 0
        while start < batch.num_rows:
            n_within_limit = (
                int(
                    offsets.searchsorted(
                        offsets[start] + ENTRIES_PER_BATCH, side="right"
                    )
                )
                - 1
                - start
            )
            n_shards = min(max(n_within_limit, 1), SHARDS_AT_ONCE)
            yield descent_fn(
                batch["entries"].slice(start, n_shards),
                lambda ids: values[features.searchsorted(ids)],
            )
            start += n_shards


def _sum_by_feature(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy("feature_ix").sum(*reports.columns[1:]).toDF(*reports.columns)
    )


def _as_matrix(table: pa.Table, width: int) -> np.ndarray:
    return pc.list_flatten(table["weights"]).to_numpy().reshape(len(table), width)
