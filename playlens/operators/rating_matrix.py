"""Ratings partitioned and cached once, so that ALS iterations only transfer factors and their partial aggregates."""

from __future__ import annotations

import math
from contextlib import nullcontext
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import components
from playlens.operators.ids import KeyDictionary
from playlens.operators.skew import Salting, fits_broadcast, is_too_small_for_skew
from playlens.session import cached, estimate_size_bytes, materialize, parallelism

# Up to this many ratings, shuffling per-song partial aggregates from every task is cheap.
FEW_RATINGS = 1_000_000

# Maximum bytes of ratings per task when counting songs. Uses one task per core unless that would exceed this limit.
BYTES_PER_COUNT = 2**30
_MAX_TASKS = 2**31 - 1


class IndexedRatings(NamedTuple):
    """Encoded ``rows`` (``triplet_id, user_id, song_id, plays``) and a ``songs`` lookup (``song, song_id, n_rows``).

    Song names are long, so they are replaced with numeric IDs. The ID is a hash of the name, which avoids a join.
    If any hashes collide, dictionary encoding is used instead.
    """

    rows: DataFrame
    songs: DataFrame
    n_ratings: int
    n_songs: int

    @classmethod
    def of(cls, ratings: DataFrame) -> IndexedRatings:
        counts = materialize(_count_per_song(ratings))
        n_songs, n_hashes, n_ratings = counts.agg(
            F.count("*"), F.count_distinct(song_hash()), F.sum("n_rows")
        ).first()
        if n_hashes == n_songs:
            songs, encoded = (
                df.withColumn("song_id", song_hash()) for df in (counts, ratings)
            )
        else:
            dictionary = KeyDictionary(ratings, "song", id_type="bigint")
            songs = dictionary.table.withColumnRenamed("ix", "song_id")
            encoded = dictionary.encode(ratings, "triplet_id", "song_id")
        ratings_df = encoded.select(
            "triplet_id", "user_id", "song_id", F.col("plays").cast("double")
        )
        return cls(ratings_df, songs, n_ratings or 0, n_songs)

    def need_blocks(self, rank: int) -> bool:
        """Return whether the data exceeds :class:`RatingMatrix` limits; see :mod:`playlens.operators.rating_blocks`."""
        return self.n_ratings > FEW_RATINGS or not fits_broadcast(
            self.n_songs, 8 * rank
        )

    def named(self, factors: DataFrame) -> DataFrame:
        """Decode song IDs, converting ``song_id, vectors`` to ``song, vectors``."""
        return (
            factors.select("song_id", "vectors")
            .join(self.songs, "song_id")
            .select("song", "vectors")
        )


class RatingMatrix:
    """Context manager that caches a small ``triplet_id, user_id, song, plays`` dataset for training.

    Ratings are partitioned by user and song factors are broadcast, so each task fits its users locally and only
    per-song partial aggregates are shuffled. Hot user keys are salted.
    """

    def __init__(self, ratings: DataFrame | IndexedRatings, rank: int) -> None:
        indexed = (
            ratings
            if isinstance(ratings, IndexedRatings)
            else IndexedRatings.of(ratings)
        )
        df = indexed.rows
        self.songs = indexed.songs
        self._rank = rank
        self.user_columns, self.song_columns = (
            [f"{prefix}{j}" for j in range(rank)] for prefix in "us"
        )
        with nullcontext() if is_too_small_for_skew(df) else cached(df):
            self._user_salting = Salting.from_sample(df, "user_id")
            salted = self._user_salting.spread(df, "triplet_id").drop("triplet_id")
            self.by_user = salted.repartition(
                parallelism(df.sparkSession), *self._user_salting.columns
            ).persist()
            # The planner only sees the cache's partitioning once the cache is materialized.
            self.by_user.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.by_user.unpersist()

    def with_songs(self, factors: DataFrame) -> DataFrame:
        """Join the ratings with song ``factors`` (``song_id, vectors``), flattened into ``song_columns``."""
        flattened = factors.select(
            "song_id", *components(F.col("vectors"), self._rank, "s")
        )
        return self.by_user.join(F.broadcast(flattened), "song_id")

    def with_users(self, ratings: DataFrame, factors: DataFrame) -> DataFrame:
        """Join ``by_user``, or the result of :meth:`with_songs`, with user factors flattened into ``user_columns``.

        ``factors`` must contain ``user_id, vectors``. Any other columns are passed through.
        """
        flattened = factors.select(
            "*", *components(F.col("vectors"), self._rank, "u")
        ).drop("vectors")
        return ratings.join(
            self._user_salting.copy(flattened).hint("shuffle_hash"),
            self._user_salting.columns,
        )


def song_hash() -> Column:
    return F.xxhash64("song")


def choose_compact_song_key(songs: DataFrame) -> Column:
    """Return a compact unique key for ``songs``: the hash of ``song``, or the name itself if any hashes collide."""
    n_songs, n_hashes = songs.agg(F.count("*"), F.count_distinct(song_hash())).first()
    return song_hash() if n_hashes == n_songs else F.col("song")


def _count_per_song(ratings: DataFrame) -> DataFrame:
    """Count ratings per song. Prefers fewer, larger tasks because each task shuffles every distinct name it reads."""
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    n_tasks = cores * max(
        math.ceil(estimate_size_bytes(ratings) / BYTES_PER_COUNT / cores), 1
    )
    return (
        ratings.coalesce(min(n_tasks, _MAX_TASKS))
        .groupBy("song")
        .agg(F.count("*").alias("n_rows"))
    )
