"""Blocked ALS for large inputs. Ratings are blocked by user once, so iterations shuffle only factors and partial sums.

Blocks are grouped into partitions, identified by ``lane``, and one task streams each partition. A song's vector is owned
by one song partition (its ``home``) and is sent once to each user partition that needs it. That partition returns
whichever is smaller: the vectors of the song's listeners, or the partial sums of its normal equations. Even a hot song
therefore receives only one row of sums per partition. As the input grows, partitions get larger first, and more are
added only when a task could no longer hold its songs. Until then, shuffle volume is proportional to the input size.

Messages (``parcels``) carry no user or song keys, because sender and receiver share a precomputed order. A hot user's
ratings are salted across several blocks, whose partial sums are merged before solving for that user.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from functools import partial, reduce
from itertools import chain, islice, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.chance import DEFAULT_SEED
from playlens.functions.packed import compress_array, decompress_array
from playlens.operators import skew
from playlens.operators.rating_matrix import IndexedRatings
from playlens.operators.ridge import solve_normal_equations
from playlens.session import (
    parked,
    releasing_shuffles,
    materialize_and_release_shuffle,
    get_shared_root,
)
from playlens.sources.files import create_small_df
from playlens.sources.folders import Folder

USERS, SONGS = "user_id", "song_id"

# A task holds one block in memory at a time and aggregates it in batches of about RATINGS_AT_ONCE ratings.
RATINGS_PER_BLOCK = 2_000_000
RATINGS_AT_ONCE = 2**15

# Each partition needs a copy of most song vectors, so use few: one core each for a JVM thread and a Python worker.
# Add partitions only if one would exceed the block limit or the byte limit for its song vectors and sums.
CORES_PER_LANE = 2
BLOCKS_PER_LANE = 32
BYTES_PER_LANE = 384 * 2**20

# A user is treated as a hot key and salted if their ratings would exceed this fraction of a block.
HOT_SHARE = 0.25

_ADDRESS = ["lane", "slot"]
_PARCEL = "lane int, slot int, vectors binary, penalty double"
_SONGS = f"{_PARCEL}, gaps binary, parcel_sizes binary"
_FITTED = f"{_SONGS}, objective double, squared_error double"

# Slot of the home record, which lists the songs a partition owns. It sorts before all other slots.
_HOME = -(2**31)

_NONE = np.empty(0, np.int32)


class RegressionConfig(NamedTuple):
    """Settings for the per-key ridge regression; see :func:`playlens.operators.ridge.fit_ridge_per_key`.

    ``reweigh`` maps the ratings' play counts and current scores (or None) to weights and targets.
    """

    rank: int
    penalty: float
    penalty_per_row: bool = False
    reweigh: (
        Callable[[np.ndarray, np.ndarray | None], tuple[np.ndarray, np.ndarray]] | None
    ) = None

    @property
    def n_sums(self) -> int:
        """Number of sums per key: row count, squared targets, right-hand side and the Gram matrix's lower triangle."""
        return 2 + self.rank * (self.rank + 3) // 2

    @property
    def most_sent(self) -> int:
        """Maximum number of user vectors that are cheaper to send than a song's sums, as each serves about two songs."""
        return 2 * self.n_sums // self.rank

    def sums(
        self,
        n_rows: np.ndarray,
        partner: np.ndarray,
        plays: np.ndarray,
        fixed: np.ndarray,
        previous: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield key slices with one column of sums per key. Ratings must be grouped by key; ``previous`` may be empty."""
        offsets = _offsets(n_rows)
        boundaries = offsets.searchsorted(np.arange(0, offsets[-1], RATINGS_AT_ONCE))
        for start, stop in pairwise(np.unique([0, *boundaries, len(n_rows)])):
            key_slice = slice(start, stop)
            rating_slice = slice(offsets[start], offsets[stop])
            features, target, weight = (
                fixed.take(partner[rating_slice], axis=0).T.copy(),
                plays[rating_slice],
                1.0,
            )
            weighted, has_ratings = features, n_rows[key_slice] > 0
            if self.reweigh:
                key_vectors = (
                    previous[key_slice].repeat(n_rows[key_slice], axis=0)
                    if len(previous)
                    else None
                )
                weight, target = self.reweigh(
                    target,
                    (
                        None
                        if key_vectors is None
                        else (key_vectors.T * features).sum(axis=0)
                    ),
                )
                weighted = weight * features
            terms = [(weight * target, target), *((row, target) for row in weighted)]
            terms += [
                (weighted[i], features[j])
                for i in range(self.rank)
                for j in range(i + 1)
            ]
            key_offsets = offsets[key_slice][has_ratings] - rating_slice.start
            sums = np.zeros((self.n_sums, stop - start))
            columns = slice(None) if has_ratings.all() else np.flatnonzero(has_ratings)
            sums[0] = n_rows[key_slice]
            for total, (a, b) in zip(sums[1:], terms):
                total[columns] = np.add.reduceat(a * b, key_offsets)
            yield key_slice, sums

    def add_sums(
        self, totals: np.ndarray, indices: np.ndarray, *sum_args: np.ndarray
    ) -> None:
        """Add each key's :meth:`sums` in place to the row of ``totals`` given by ``indices``."""
        for key_slice, sums in self.sums(*sum_args):
            totals[indices[key_slice]] += sums.T

    def solve(self, sums: np.ndarray) -> tuple[np.ndarray, float, float]:
        """Solve each column of ``sums`` and return the vectors, the total loss, and the penalty included in that loss."""
        rhs = sums[2 : 2 + self.rank]
        gram_lower = sums[2 + self.rank :]
        reg_params = self.penalty * (
            np.maximum(sums[0], 1) if self.penalty_per_row else 1.0
        )
        w = solve_normal_equations(gram_lower, rhs, reg_params)
        return (
            w.T,
            float((sums[1] - (w * rhs).sum(axis=0)).sum()),
            float((reg_params * w * w).sum()),
        )


class BlockedFactors(NamedTuple):
    """User or song factors: one row per user block or song partition, plus the vectors of any hot users."""

    key: str
    blocks: DataFrame
    hot: np.ndarray = _NONE
    objective: float = math.nan
    squared_error: float = math.nan

    @property
    def parcels(self) -> DataFrame:
        """The vectors as messages addressed to their own layout records."""
        return self.blocks.select(*_ADDRESS, "vectors", "penalty")


class RatingBlocks:
    """Context manager that caches ratings for training. New :class:`BlockedFactors` replace earlier ones for the same key."""

    def __init__(self, ratings: IndexedRatings, regression: RegressionConfig) -> None:
        self._spark = ratings.rows.sparkSession
        self._regression = regression
        self._grid = _BlockGrid.of(ratings, regression)
        self._stored = {USERS: ExitStack(), SONGS: ExitStack()}

        hot_threshold = max(
            HOT_SHARE * ratings.n_ratings / self._grid.n_blocks, skew.ROWS_PER_SALT
        )
        self._hot_parts = _hot_parts(ratings.rows, hot_threshold)
        user_layout = self._lay_out_users(ratings.rows)
        self._layouts = {USERS: user_layout, SONGS: self._lay_out_songs(user_layout)}
        hot_block_rows = (
            user_layout.filter(F.length("hot_at") > 0).select("slot").collect()
            if self._hot_parts
            else []
        )
        self._hot_blocks = [row.slot for row in hot_block_rows]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for key in SONGS, USERS:
            self._layouts[key].unpersist()
            self._stored[key].close()

    def start(self, songs: DataFrame) -> BlockedFactors:
        """Initialize the song factors from a ``song_id, vectors`` DataFrame."""
        rank = self._regression.rank
        n_lanes = self._grid.n_lanes

        def align_vectors(layout: pa.Table, rows: pa.Table) -> pa.Table:
            (home,) = _LayoutRecord.each_of(layout.to_batches())
            vectors = np.zeros((len(home.songs), rank))
            initial_values = pc.list_flatten(rows["vectors"]).to_numpy()
            vectors[home.songs.searchsorted(rows[SONGS].to_numpy())] = (
                initial_values.reshape(-1, rank)
            )
            return pa.table(_build_routed_factor_batch(home, vectors))

        lane = F.pmod(SONGS, F.lit(n_lanes)).cast("int").alias("lane")
        initial_df = songs.select(
            lane, SONGS, F.slice("vectors", 1, rank).alias("vectors")
        ).repartitionById(n_lanes, "lane")
        home_records = (
            self._layouts[SONGS]
            .filter(F.col("slot") == _HOME)
            .drop("keys")
            .groupBy("lane")
        )
        return BlockedFactors(
            SONGS,
            self._store(
                SONGS,
                home_records.cogroup(initial_df.groupBy("lane")).applyInArrow(
                    align_vectors, _SONGS
                ),
            ),
        )

    def fit(
        self, fixed: BlockedFactors, previous: BlockedFactors | None = None
    ) -> BlockedFactors:
        """Run one ALS half-step, fitting the side opposite ``fixed``. Its ``previous`` factors give the current scores."""
        return (
            self._fit_users(fixed, previous)
            if fixed.key == SONGS
            else self._fit_songs(fixed, previous)
        )

    def run_round(self, songs: BlockedFactors) -> BlockedFactors:
        """Run one ALS iteration, fitting users and then songs without storing the user factors."""
        with self._delivered_once(self._sent(songs)) as messages:
            hot_vectors, _, hot_penalty = self._fit_hot_users(messages)
            return self._fitted_songs(self._answers(messages, hot_vectors), hot_penalty)

    def run_last_round(self, songs: BlockedFactors) -> tuple[DataFrame, DataFrame]:
        """Run the final iteration and return the user and song factors in the format of :meth:`table`.

        Each task outputs the vectors it fits. Fitting users twice, for the output and for the song update, is cheaper
        than storing and shuffling them. Both tables come from a single write, so ``songs`` is shuffled only once.
        """
        grid, regression = self._grid, self._regression
        with self._delivered_once(self._sent(songs)) as messages:
            hot_vectors = self._fit_hot_users(messages)[0]

            def fit_users(parts: Iterator[_LayoutRecord]) -> Iterator[_LayoutRecord]:
                return _UserPartition(parts, grid, regression).fitted_blocks(
                    hot_vectors
                )

            users_df = self._listed(USERS, _OF_LANES, messages, fit_users)
            responses = self._answers(messages, hot_vectors)
            songs_df = self._listed(
                SONGS,
                _ARRAYS,
                responses,
                lambda parts: [_solve_song_partition(parts, regression)[0]],
            )
            factors_df = materialize_and_release_shuffle(
                self._with_hot(users_df, hot_vectors).unionByName(
                    songs_df, allowMissingColumns=True
                )
            )
        return tuple(
            factors_df.filter(F.col(key).isNotNull()).select(key, "vectors")
            for key in (USERS, SONGS)
        )

    def table(self, side: BlockedFactors) -> DataFrame:
        """Materialize the key and ``vectors`` of ``side`` as a DataFrame that stays valid after the context exits."""
        return materialize_and_release_shuffle(
            self._with_hot(
                self._listed(side.key, ["hot_at"], side.parcels, iter), side.hot
            )
        )

    def _listed(
        self, key: str, columns: Sequence[str], messages: DataFrame, task: Callable
    ) -> DataFrame:
        """Run ``task`` on each partition and explode its records into ``key`` and ``vectors`` rows, excluding hot users."""
        rank = self._regression.rank

        def explode_vectors(parts: Iterator[_LayoutRecord]) -> Iterator[pa.RecordBatch]:
            for record in task(parts):
                if len(record.vectors):
                    vectors = pa.FixedSizeListArray.from_arrays(
                        record.vectors.ravel(), rank
                    ).cast(pa.list_(pa.float64()))
                    non_hot_idx = np.delete(np.arange(len(vectors)), record.hot_at)
                    yield pa.record_batch({key: record.keys, "vectors": vectors}).take(
                        non_hot_idx
                    )

        key_type = self._layouts[key].schema["keys"].dataType.elementType
        schema = f"{key} {key_type.simpleString()}, vectors array<double>"
        return self._meet(key, ["keys", *columns], messages, explode_vectors, schema)

    def _with_hot(self, factors_df: DataFrame, hot_vectors: np.ndarray) -> DataFrame:
        return factors_df.union(
            create_small_df(
                self._spark,
                list(zip(self._hot_parts, hot_vectors.tolist())),
                factors_df.schema,
            )
        )

    def _lay_out_users(self, ratings: DataFrame) -> DataFrame:
        grid = self._grid
        salts_by_user = self._hot_parts
        schema = _LayoutRecord.schema(ratings.schema[USERS].dataType.simpleString())

        def encode_block(rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [record.as_row() for record in _build_song_counts_and_block(rows, grid)]
            )

        hot_idx = F.lit(0)
        if salts_by_user:
            position = F.array_position(F.lit(list(salts_by_user)), F.col(USERS))
            hot_idx = (
                F.when(F.col(USERS).isin(list(salts_by_user)), position)
                .otherwise(0)
                .cast("int")
            )
        salt = F.pmod(
            F.xxhash64("triplet_id", USERS),
            F.lit([1, *salts_by_user.values()])[hot_idx],
        )
        block = (
            (F.pmod(F.xxhash64(USERS), F.lit(grid.n_blocks)) + salt) % grid.n_blocks
        ).cast("int")
        partitioned_df = (
            ratings.withColumn("block", block)
            .drop("triplet_id")
            .repartitionById(grid.n_blocks, "block")
        )
        blocks = (
            partitioned_df.withColumn("hot_no", hot_idx - 1)
            .groupBy("block")
            .applyInArrow(encode_block, schema)
        )
        return self._cached(
            blocks,
            partial(
                _build_user_partition, grid=grid, most_sent=self._regression.most_sent
            ),
            schema,
        )

    def _lay_out_songs(self, user_layout: DataFrame) -> DataFrame:
        grid = self._grid
        schema = _LayoutRecord.schema("bigint")
        routing_df = _map_partitions(
            user_layout.drop("keys"),
            lambda parts: map(
                _LayoutRecord.as_row, _build_routing_records(parts, grid)
            ),
            schema,
        )
        return self._cached(
            routing_df, partial(_build_song_partition, grid=grid), schema
        )

    def _cached(
        self, sent: DataFrame, build_layout: Callable, schema: str
    ) -> DataFrame:
        def repartition_and_sort(rows: DataFrame) -> DataFrame:
            return rows.repartitionById(
                self._grid.n_lanes, "lane"
            ).sortWithinPartitions(_ADDRESS)

        layout = repartition_and_sort(
            _map_partitions(
                repartition_and_sort(sent),
                lambda parts: map(_LayoutRecord.as_row, build_layout(parts)),
                schema,
            )
        )
        # The planner only knows a cache's partitioning and sort order once it is materialized.
        layout.persist().count()
        return layout

    def _meet(
        self,
        key: str,
        columns: Sequence[str],
        rows: DataFrame,
        task: Callable,
        schema: str,
        block_ids: Sequence[int] = (),
    ) -> DataFrame:
        """Left-join the layout to ``rows`` by address, without shuffling the layout, and run ``task`` on each partition.

        Cached ``rows`` are assumed to be partitioned already; see :meth:`_delivered_once`.
        """
        layout = self._layouts[key].select(*_ADDRESS, *columns)
        messages = (
            rows if rows.is_cached else rows.repartitionById(self._grid.n_lanes, "lane")
        )
        if block_ids:
            lanes = sorted({self._grid.lane_of(block) for block in block_ids})
            slot = F.col("slot")
            predicate = F.col("lane").isin(lanes) & ((slot < 0) | slot.isin(block_ids))
            layout = layout.filter(predicate)
            messages = messages.filter(predicate)
        return _map_partitions(
            layout.join(messages.hint("merge"), _ADDRESS, "left"), task, schema
        )

    def _in_lanes(
        self, messages: DataFrame, task: Callable, block_ids: Sequence[int] = ()
    ) -> DataFrame:
        """Run ``task`` on each :class:`_UserPartition` and return the messages it produces."""
        grid, regression = self._grid, self._regression
        return self._meet(
            USERS,
            _OF_LANES,
            messages,
            lambda parts: task(_UserPartition(parts, grid, regression)),
            _PARCEL,
            block_ids,
        )

    def _answers(self, messages: DataFrame, hot_vectors: np.ndarray) -> DataFrame:
        return self._in_lanes(
            messages, lambda lane: lane.answers(lane.fitted_blocks(hot_vectors), _NONE)
        )

    def _delivered_once(self, messages: DataFrame) -> AbstractContextManager[DataFrame]:
        """Partition and cache ``messages`` for reuse if there are hot users, since those are fitted in a separate job."""
        return (
            parked(messages.repartitionById(self._grid.n_lanes, "lane"))
            if self._hot_blocks
            else nullcontext(messages)
        )

    def _sent(self, songs: BlockedFactors) -> DataFrame:
        rank = self._regression.rank
        n_lanes = self._grid.n_lanes

        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for home in _LayoutRecord.each_of(batches):
                for lane, deltas in enumerate(
                    _split_by_sizes(home.gaps, home.parcel_sizes)
                ):
                    yield _build_message_batch(
                        lane,
                        home.lane - n_lanes,
                        home.vectors.reshape(-1, rank)[deltas.cumsum()],
                    )

        return songs.blocks.select(
            *_ADDRESS, "vectors", "gaps", "parcel_sizes"
        ).mapInArrow(build_messages, _PARCEL)

    def _fit_hot_users(self, messages: DataFrame) -> tuple[np.ndarray, float, float]:
        """Fit hot users first, as the song sums need their vectors. With only a few per block, they fit on the driver."""
        sums = np.zeros((len(self._hot_parts), self._regression.n_sums))
        if self._hot_blocks:
            with releasing_shuffles(self._spark):
                partial_sums = self._in_lanes(
                    messages, _UserPartition.hot_sums, self._hot_blocks
                ).toArrow()
            for record in _LayoutRecord.each_of(
                partial_sums.sort_by("slot").to_batches()
            ):
                indexed_sums = record.vectors.reshape(-1, 1 + sums.shape[1])
                sums[indexed_sums[:, 0].astype(np.int64)] += indexed_sums[:, 1:]
        return self._regression.solve(sums.T)

    def _fit_users(
        self, songs: BlockedFactors, previous: BlockedFactors | None
    ) -> BlockedFactors:
        outgoing = (
            self._sent(songs)
            if previous is None
            else self._sent(songs).union(previous.parcels)
        )
        with self._delivered_once(outgoing) as messages:
            hot_vectors = self._fit_hot_users(messages)[0]

            def fit_partition(lane: _UserPartition) -> Iterator[pa.RecordBatch]:
                return (
                    _build_message_batch(block.lane, block.slot, block.vectors)
                    for block in lane.fitted_blocks(hot_vectors)
                )

            return BlockedFactors(
                USERS,
                self._store(USERS, self._in_lanes(messages, fit_partition)),
                hot_vectors,
            )

    def _fit_songs(
        self, users: BlockedFactors, previous: BlockedFactors | None
    ) -> BlockedFactors:
        messages = (
            users.parcels
            if previous is None
            else self._sent(previous).union(users.parcels)
        )
        responses = self._in_lanes(
            messages, lambda lane: lane.answers(lane.blocks, lane.songs)
        )
        return self._fitted_songs(
            responses if previous is None else responses.union(previous.parcels)
        )

    def _fitted_songs(
        self, messages: DataFrame, hot_penalty: float = 0.0
    ) -> BlockedFactors:
        fit_partition = partial(_fit_song_partition, regression=self._regression)
        factors_df = self._store(
            SONGS, self._meet(SONGS, _ARRAYS, messages, fit_partition, _FITTED)
        )
        totals = (
            factors_df.select("lane", "objective", "squared_error")
            .toArrow()
            .sort_by("lane")
        )
        objective, squared_error = (
            float(column.to_numpy().sum()) for column in totals.columns[1:]
        )
        return BlockedFactors(
            SONGS, factors_df, _NONE, objective + hot_penalty, squared_error
        )

    def _store(self, key: str, blocks: DataFrame) -> DataFrame:
        """Write factors to a new temporary folder, then release their shuffle files and the factors they replace."""
        with ExitStack() as stack, releasing_shuffles(self._spark):
            folder = stack.enter_context(
                Folder(self._spark, get_shared_root(self._spark)).temporary("playlens-")
            )
            blocks.write.parquet(folder.path, compression="none")
            self._stored[key].close()
            self._stored[key] = stack.pop_all()
        return self._spark.read.schema(blocks.schema).parquet(folder.path)


class _BlockGrid(NamedTuple):
    """Partition and block counts. Each partition holds a contiguous range of block IDs."""

    n_lanes: int
    n_blocks: int

    @classmethod
    def of(cls, ratings: IndexedRatings, regression: RegressionConfig) -> _BlockGrid:
        cores = ratings.rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = cores * max(
            math.ceil(ratings.n_ratings / RATINGS_PER_BLOCK / cores), 1
        )
        n_lanes = max(math.ceil(cores / CORES_PER_LANE), 2)
        while n_blocks > n_lanes * BLOCKS_PER_LANE or not _songs_fit_in_memory(
            ratings, regression, n_lanes
        ):
            n_lanes *= 2
        return cls(n_lanes, n_lanes * math.ceil(n_blocks / n_lanes))

    def lane_of(self, block: int) -> int:
        return block * self.n_lanes // self.n_blocks


class _LayoutRecord(NamedTuple):
    """A layout row, plus the ``vectors`` and ``penalty`` of any message joined to it. Unused fields are empty.

    A user partition starts with one header per song partition, at slot ``home - n_lanes``. The header lists the ``songs``
    received from that partition; partial sums are returned for those at ``summed_at``. Blocks follow, with the block ID
    as the slot. A block has ``n_rows`` ratings for each of its ``keys``, and ``partner`` indexes the partition's songs.
    ``sent`` concatenates the user indices of the outgoing messages. ``summed`` indexes the ratings to pre-aggregate,
    grouped by song with ``n_summed`` each, which are added to the partition's sums at ``summed_at``. ``hot_no`` and
    ``hot_at`` hold the global and block-local indices of the hot users.

    A song partition starts with its home record, which holds its ``songs`` and, in ``gaps``, the delta-encoded song
    indices of each outgoing message. One header per user partition maps that partition's sums to the songs at
    ``summed_at``. Each block's unaggregated ratings follow, with ``n_rows`` for each song at ``summed_at`` and
    ``partner`` indexing the user vectors in that block's message.
    """

    lane: int
    slot: int
    keys: pa.Array = pa.array([], pa.int64())
    penalty: float = 0.0
    vectors: np.ndarray = _NONE
    songs: np.ndarray = _NONE
    n_rows: np.ndarray = _NONE
    partner: np.ndarray = _NONE
    plays: np.ndarray = _NONE
    sent: np.ndarray = _NONE
    gaps: np.ndarray = _NONE
    parcel_sizes: np.ndarray = _NONE
    summed: np.ndarray = _NONE
    n_summed: np.ndarray = _NONE
    summed_at: np.ndarray = _NONE
    hot_at: np.ndarray = _NONE
    hot_no: np.ndarray = _NONE

    @staticmethod
    def schema(key_type: str) -> str:
        return f"lane int, slot int, keys array<{key_type}>, " + ", ".join(
            f"{name} binary" for name in _ARRAYS
        )

    @classmethod
    def each_of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_LayoutRecord]:
        """Lazily decode Arrow batches into records."""
        for batch in batches:
            for row in zip(*batch.columns):
                yield cls(
                    **{
                        name: _decode_field(name, value)
                        for name, value in zip(batch.schema.names, row)
                    }
                )

    @property
    def key_no(self) -> np.ndarray:
        """Each rating's index into ``keys``."""
        return np.arange(len(self.n_rows), dtype=np.int32).repeat(self.n_rows)

    def as_row(self) -> pa.RecordBatch:
        keys = pa.ListArray.from_arrays([0, len(self.keys)], self.keys)
        arrays = {
            name: [compress_array(getattr(self, name), _get_field_dtype(name))]
            for name in _ARRAYS
        }
        return pa.record_batch(
            _build_address_columns(self.lane, self.slot) | {"keys": keys} | arrays
        )


_ARRAYS = _LayoutRecord._fields[_LayoutRecord._fields.index("songs") :]
_OF_LANES = [name for name in _ARRAYS if name != "songs"]


class _UserPartition:
    """Task-local view of a user partition. ``songs`` holds any song vectors; ``blocks`` is a single-pass iterator."""

    def __init__(
        self,
        parts: Iterator[_LayoutRecord],
        grid: _BlockGrid,
        regression: RegressionConfig,
    ) -> None:
        headers = list(islice(parts, grid.n_lanes))
        self.songs = np.concatenate([header.vectors for header in headers]).reshape(
            -1, regression.rank
        )
        self.blocks = parts
        self._sum_sizes = np.array([len(header.summed_at) for header in headers])
        self._regression = regression
        self._slot = headers[0].lane - grid.n_lanes

    def hot_sums(self) -> Iterator[pa.RecordBatch]:
        """Yield the global indices and partial sums of each block's hot users."""
        regression = self._regression
        for block in self.blocks:
            is_hot = np.isin(block.key_no, block.hot_at)
            sums = np.zeros((len(block.hot_at), regression.n_sums))
            ratings = (
                block.n_rows[block.hot_at],
                block.partner[is_hot],
                block.plays[is_hot],
            )
            previous = _take_if_nonempty(
                block.vectors.reshape(-1, regression.rank), block.hot_at
            )
            regression.add_sums(
                sums, np.arange(len(sums)), *ratings, self.songs, previous
            )
            yield _build_message_batch(
                block.lane, block.slot, np.column_stack([block.hot_no, sums])
            )

    def fitted_blocks(self, hot_vectors: np.ndarray) -> Iterator[_LayoutRecord]:
        """Yield each block with updated user vectors and its regularization penalty, which excludes hot users."""
        regression = self._regression
        for block in self.blocks:
            vectors = np.empty((len(block.n_rows), regression.rank))
            penalty = 0.0
            is_hot = np.isin(np.arange(len(vectors)), block.hot_at)
            previous = block.vectors.reshape(-1, regression.rank)
            for key_slice, sums in regression.sums(
                block.n_rows, block.partner, block.plays, self.songs, previous
            ):
                sums[:, is_hot[key_slice]] = 0
                vectors[key_slice], _, batch_penalty = regression.solve(sums)
                penalty += batch_penalty
            vectors[block.hot_at] = hot_vectors[block.hot_no]
            yield block._replace(vectors=vectors, penalty=penalty)

    def answers(
        self, blocks: Iterator[_LayoutRecord], previous: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the per-block user vectors and combined sums that each song partition needs. ``previous`` may be empty."""
        regression, penalty = self._regression, 0.0
        sums = np.zeros((self._sum_sizes.sum(), regression.n_sums))
        for block in blocks:
            user_vectors = block.vectors.reshape(-1, regression.rank)
            penalty = penalty + block.penalty
            song_idx = block.partner[block.summed[_offsets(block.n_summed)[:-1]]]
            ratings = (
                block.n_summed,
                block.key_no[block.summed],
                block.plays[block.summed],
            )
            regression.add_sums(
                sums,
                block.summed_at,
                *ratings,
                user_vectors,
                _take_if_nonempty(previous, song_idx),
            )
            for home, user_idx in enumerate(
                _split_by_sizes(block.sent, block.parcel_sizes)
            ):
                if len(user_idx):
                    yield _build_message_batch(
                        home, block.slot, user_vectors.take(user_idx, axis=0)
                    )
        for home, partial_sums in enumerate(_split_by_sizes(sums, self._sum_sizes)):
            yield _build_message_batch(
                home, self._slot, partial_sums, penalty if home == 0 else 0.0
            )


def _fit_song_partition(
    parts: Iterator[_LayoutRecord], regression: RegressionConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the result of :func:`_solve_song_partition` as a :class:`BlockedFactors` row."""
    home, objective, squared_error = _solve_song_partition(parts, regression)
    yield _build_routed_factor_batch(
        home, home.vectors, objective=objective, squared_error=squared_error
    )


def _solve_song_partition(
    parts: Iterator[_LayoutRecord], regression: RegressionConfig
) -> tuple[_LayoutRecord, float, float]:
    """Fit song vectors from all responses. Return the updated home record and the partition's objective and squared error."""
    home = next(parts)
    objective = 0.0
    squared_error = 0.0
    sums = np.zeros((len(home.songs), regression.n_sums))
    previous = home.vectors.reshape(-1, regression.rank)
    for record in parts:
        if record.slot < 0:
            sums[record.summed_at] += record.vectors.reshape(-1, regression.n_sums)
            objective += record.penalty
        else:
            sum_args = (
                record.n_rows,
                record.partner,
                record.plays,
                record.vectors.reshape(-1, regression.rank),
            )
            regression.add_sums(
                sums,
                record.summed_at,
                *sum_args,
                _take_if_nonempty(previous, record.summed_at),
            )
    vectors = np.empty((len(sums), regression.rank))
    for start in range(0, len(sums), RATINGS_AT_ONCE):
        key_slice = slice(start, start + RATINGS_AT_ONCE)
        vectors[key_slice], loss, penalty = regression.solve(sums[key_slice].T.copy())
        objective = objective + loss
        squared_error = squared_error + loss - penalty
    return home._replace(vectors=vectors), objective, squared_error


def _build_song_counts_and_block(
    rows: pa.Table, grid: _BlockGrid
) -> tuple[_LayoutRecord, _LayoutRecord]:
    """Return a block's per-song rating counts, at slot ``-1 - block_id``, and its ratings grouped by user."""
    (keys, user_idx), (songs, song_idx), block_id = (
        _dictionary_encode(rows[USERS]),
        _dictionary_encode(rows[SONGS]),
        rows["block"][0].as_py(),
    )
    hot_idx = np.empty(len(keys), np.int32)
    lane = grid.lane_of(block_id)
    hot_idx[user_idx] = rows["hot_no"].to_numpy()
    order = _stable_argsort(user_idx)
    hot_positions = np.flatnonzero(hot_idx >= 0)
    ratings = {
        "n_rows": np.bincount(user_idx),
        "partner": song_idx[order],
        "plays": rows["plays"].to_numpy()[order],
    }
    song_counts = _LayoutRecord(
        lane,
        -1 - block_id,
        keys[:0],
        songs=songs.to_numpy(),
        n_rows=np.bincount(song_idx),
    )
    return song_counts, _LayoutRecord(
        lane,
        block_id,
        keys,
        hot_at=hot_positions,
        hot_no=hot_idx[hot_positions],
        **ratings,
    )


def _build_user_partition(
    parts: Iterator[_LayoutRecord], grid: _BlockGrid, most_sent: int
) -> Iterator[_LayoutRecord]:
    """Build a user partition from :func:`_build_song_counts_and_block` records.

    Songs with more than ``most_sent`` ratings in the partition are marked for pre-aggregation.
    """
    song_counts, blocks = _split_headers_and_blocks(parts)
    songs = reduce(
        lambda acc, record: _sorted_unique(np.append(acc, record.songs)),
        song_counts,
        _NONE,
    )
    n_rows = np.zeros(len(songs), np.int64)
    home_lanes = songs % grid.n_lanes
    for record in song_counts:
        n_rows[songs.searchsorted(record.songs)] += record.n_rows
    receive_order = _stable_argsort(home_lanes)
    first_record = song_counts[0]
    for home, indices in enumerate(
        _split_by_sizes(receive_order, np.bincount(home_lanes, minlength=grid.n_lanes))
    ):
        summed_at = np.flatnonzero(n_rows[indices] > most_sent)
        yield _LayoutRecord(
            first_record.lane,
            home - grid.n_lanes,
            first_record.keys,
            songs=songs[indices],
            summed_at=summed_at,
        )

    vector_idx = _stable_argsort(receive_order)
    sum_idx = (n_rows[receive_order] > most_sent).cumsum() - 1
    songs_by_block = {-1 - record.slot: record.songs for record in song_counts}
    for block in blocks:
        song_idx = songs.searchsorted(songs_by_block[block.slot])[block.partner]
        n_users = len(block.n_rows)
        is_unaggregated = n_rows[song_idx] <= most_sent
        partner = vector_idx[song_idx]
        dest_lanes, user_idx = np.divmod(
            _sorted_unique(
                home_lanes[song_idx[is_unaggregated]] * n_users
                + block.key_no[is_unaggregated]
            ),
            n_users,
        )
        summed, indices, n_summed = _group_by_song(partner, ~is_unaggregated)
        block = block._replace(
            partner=partner,
            sent=user_idx,
            parcel_sizes=np.bincount(dest_lanes, minlength=grid.n_lanes),
        )
        yield block._replace(
            summed=summed, n_summed=n_summed, summed_at=sum_idx[indices]
        )


def _build_routing_records(
    parts: Iterator[_LayoutRecord], grid: _BlockGrid
) -> Iterator[_LayoutRecord]:
    """Yield, for each song partition, the songs this user partition needs and the ratings it will not pre-aggregate."""
    headers = list(islice(parts, grid.n_lanes))
    for home, header in enumerate(headers):
        yield header._replace(lane=home, slot=header.lane - grid.n_lanes)
    song_offsets = _offsets(np.array([len(header.songs) for header in headers]))
    for block in parts:
        is_unaggregated = np.ones(len(block.partner), bool)
        user_idx = block.key_no
        is_unaggregated[block.summed] = False
        unaggregated_idx, songs, n_rows = _group_by_song(block.partner, is_unaggregated)
        boundaries = songs.searchsorted(song_offsets)
        rating_offsets = _offsets(n_rows)
        for home, (sent_users, (start, stop)) in enumerate(
            zip(_split_by_sizes(block.sent, block.parcel_sizes), pairwise(boundaries))
        ):
            if len(sent_users):
                rating_idx = unaggregated_idx[
                    rating_offsets[start] : rating_offsets[stop]
                ]
                song_idx = songs[start:stop] - song_offsets[home]
                ratings = {
                    "partner": sent_users.searchsorted(user_idx[rating_idx]),
                    "plays": block.plays[rating_idx],
                }
                yield _LayoutRecord(
                    home,
                    block.slot,
                    summed_at=song_idx,
                    n_rows=n_rows[start:stop],
                    **ratings,
                )


def _build_song_partition(
    parts: Iterator[_LayoutRecord], grid: _BlockGrid
) -> Iterator[_LayoutRecord]:
    """Build a song partition from the :func:`_build_routing_records` output addressed to it."""
    headers, blocks = _split_headers_and_blocks(parts)
    songs = _sorted_unique(np.concatenate([header.songs for header in headers]))
    song_idx_by_lane = [_NONE] * grid.n_lanes
    for header in headers:
        song_idx_by_lane[header.slot] = songs.searchsorted(header.songs)
    deltas = np.concatenate(
        [np.diff(song_idx, prepend=0) for song_idx in song_idx_by_lane]
    )
    sizes = np.array([*map(len, song_idx_by_lane)])
    yield _LayoutRecord(
        headers[0].lane,
        _HOME,
        pa.array(songs),
        songs=songs,
        gaps=deltas,
        parcel_sizes=sizes,
    )
    for header in headers:
        yield _LayoutRecord(
            header.lane,
            header.slot,
            summed_at=song_idx_by_lane[header.slot][header.summed_at],
        )
    for block in blocks:
        yield block._replace(
            summed_at=song_idx_by_lane[grid.lane_of(block.slot)][block.summed_at]
        )


def _songs_fit_in_memory(
    ratings: IndexedRatings, regression: RegressionConfig, n_lanes: int
) -> bool:
    """Check whether, given ``n_lanes``, a task can hold a user partition's song vectors and sums, or a song partition's sums."""
    max_doubles = BYTES_PER_LANE / 8
    ratings_per_lane = F.col("n_rows") / n_lanes
    if ratings.n_songs * (regression.rank + regression.n_sums) <= max_doubles:
        return True
    doubles_per_song = regression.rank * F.least(
        ratings_per_lane, F.lit(1)
    ) + regression.n_sums * (ratings_per_lane > regression.most_sent).cast("int")
    return (
        ratings.n_songs * regression.n_sums <= max_doubles * n_lanes
        and ratings.songs.agg(F.sum(doubles_per_song)).first()[0] <= max_doubles
    )


def _hot_parts(ratings: DataFrame, threshold: float) -> dict[object, int]:
    """Return the salt count for each user estimated to exceed ``threshold`` ratings. There are only a few per block."""
    sample_df = ratings.select(USERS).sample(skew.SAMPLE_SHARE, seed=DEFAULT_SEED)
    counts_df = sample_df.groupBy(USERS).agg(
        (F.count("*") / skew.SAMPLE_SHARE).alias("n_rows")
    )
    return {
        user: math.ceil(n_rows / threshold)
        for user, n_rows in sorted(
            counts_df.filter(F.col("n_rows") > threshold).collect()
        )
    }


def _map_partitions(rows: DataFrame, task: Callable, schema: str) -> DataFrame:
    """Stream each partition's records through ``task``. ``rows`` must already be partitioned by ``lane``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from task(_validate_slot_order(_LayoutRecord.each_of(batches)))

    return (
        rows.sortWithinPartitions(_ADDRESS)
        .groupBy("lane")
        .applyInArrow(process_partition, schema)
    )


def _validate_slot_order(parts: Iterator[_LayoutRecord]) -> Iterator[_LayoutRecord]:
    last_slot = -math.inf
    for record in parts:
        if record.slot <= last_slot:
            raise RuntimeError(f"the parts of lane {record.lane} arrived out of order")
        last_slot = record.slot
        yield record


def _split_headers_and_blocks(
    parts: Iterator[_LayoutRecord],
) -> tuple[list[_LayoutRecord], Iterator[_LayoutRecord]]:
    """Return the leading header records and an iterator over the blocks that follow."""
    headers = []
    for record in parts:
        if record.slot >= 0:
            return headers, chain([record], parts)
        headers.append(record)
    return headers, parts


def _build_address_columns(lane: int, slot: int) -> dict[str, pa.Array]:
    return {"lane": pa.array([lane], pa.int32()), "slot": pa.array([slot], pa.int32())}


def _build_message_batch(
    lane: int,
    slot: int,
    payload: np.ndarray,
    penalty: float = 0.0,
    **extra_fields: object,
) -> pa.RecordBatch:
    fields = {
        "vectors": compress_array(payload, np.float64),
        "penalty": penalty,
    } | extra_fields
    return pa.record_batch(
        _build_address_columns(lane, slot)
        | {name: [value] for name, value in fields.items()}
    )


def _build_routed_factor_batch(
    home: _LayoutRecord, vectors: np.ndarray, **totals: float
) -> pa.RecordBatch:
    """Encode a song partition's vectors with their routing table, so that sending them needs no join."""
    routes = {
        name: compress_array(getattr(home, name), np.int32)
        for name in ("gaps", "parcel_sizes")
    }
    return _build_message_batch(home.lane, _HOME, vectors, **routes, **totals)


def _decode_field(name: str, value: pa.Scalar) -> object:
    if name in _ADDRESS:
        return value.as_py()
    if name == "penalty":
        return value.as_py() or 0.0
    return (
        value.values
        if name == "keys"
        else decompress_array(value.as_buffer(), _get_field_dtype(name))
    )


def _take_if_nonempty(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return vectors[indices] if len(vectors) else vectors


def _group_by_song(
    partner: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the ratings selected by ``mask``, sorted by song, their distinct songs, and the count per song."""
    indices = np.flatnonzero(mask)
    indices = indices[_stable_argsort(partner[indices])]
    starts = np.flatnonzero(np.diff(partner[indices], prepend=-1))
    return indices, partner[indices[starts]], np.diff(starts, append=len(indices))


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = values.dictionary_encode().combine_chunks()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order))
    return encoded.dictionary.take(order), inverse_order[encoded.indices.to_numpy()]


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, sizes.cumsum())


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of 32-bit integers using the much faster ``sort`` on packed (value, index) pairs."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))).astype(
        np.int32
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )


def _split_by_sizes(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into consecutive chunks with the given row counts."""
    return np.split(values, sizes.cumsum()[:-1])


def _get_field_dtype(name: str) -> type:
    return {"vectors": np.float64, "plays": np.float64, "songs": np.int64}.get(
        name, np.int32
    )
