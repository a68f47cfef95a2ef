"""Learn user and song latent factors from play counts with alternating least squares (ALS).

Ratings have columns ``triplet_id, user_id, song, plays``. Each round solves for the user factors with the song
factors fixed, then does the reverse and materializes the song factors. Small inputs are joined with the factors
and aggregated; large inputs are partitioned into blocks that exchange factors. Both compute the same updates.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import chance
from playlens.functions.vectors import components, dot
from playlens.operators import skew
from playlens.operators.model import RANK
from playlens.operators.ordering import number_rows
from playlens.operators.rating_blocks import (
    RatingBlocks,
    RegressionConfig,
    BlockedFactors,
)
from playlens.operators.rating_matrix import IndexedRatings, RatingMatrix
from playlens.operators.ridge import fit_ridge_per_key
from playlens.session import materialize

logger = logging.getLogger(__name__)

INITIAL_VALUE = 0.5

# Adds initial factor ``vectors`` of the given rank to a ``song, song_id`` DataFrame.
Initializer = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters.

    ``penalty`` is the L2 regularization weight, scaled by each vector's rating count if ``penalty_per_rating`` is set.
    """

    rank: int = RANK
    rounds: int = 3
    penalty: float = 1.0
    penalty_per_rating: bool = False

    def __post_init__(self) -> None:
        if self.rank < 1 or self.rounds < 1:
            raise ValueError("rank and rounds must be at least 1")
        if self.penalty <= 0:
            raise ValueError("the penalty must be positive")


class Factors(NamedTuple):
    """User factors (``user_id, vectors``) and song factors (``song, vectors``)."""

    users: DataFrame
    songs: DataFrame


class RoundMetrics(NamedTuple):
    round_no: int
    objective: float
    mse: float


def constant_initializer(value: float = INITIAL_VALUE) -> Initializer:
    """Return an initializer that sets every component to ``value``; see :func:`train_songs_from_constant`."""
    return lambda songs, rank: songs.withColumn(
        "vectors", F.array_repeat(F.lit(value), rank)
    )


def varied_start(songs: DataFrame, rank: int) -> DataFrame:
    """Initialize factors deterministically, varying by component and by the song's position when sorted by name."""
    initial_values = (
        INITIAL_VALUE + 0.25 * F.sin((j + 1) * F.col("position")) for j in range(rank)
    )
    return number_rows(songs, ["song"], "position", start=0).withColumn(
        "vectors", F.array(*initial_values)
    )


def random_initializer(seed: int) -> Initializer:
    """Return an initializer that samples components uniformly around zero, scaled to roughly unit vector norm."""

    def initialize(songs: DataFrame, rank: int) -> DataFrame:
        return songs.withColumn(
            "vectors",
            chance.random_vector(F.col("song"), rank, math.sqrt(3 / rank), seed),
        )

    return initialize


def warm_start_initializer(model: DataFrame) -> Initializer:
    """Return an initializer that reuses the factors in ``model``, defaulting to ``INITIAL_VALUE`` for unseen songs."""

    def initialize(songs: DataFrame, rank: int) -> DataFrame:
        vector = F.coalesce("vectors", F.array_repeat(F.lit(INITIAL_VALUE), rank))
        return songs.join(model, "song", "left").withColumn("vectors", vector)

    return initialize


def fit_side(
    ratings: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit all user or song factors with the other side held fixed. Returns ``key, n_triplets, vectors``."""
    join_key = "song" if key == "user_id" else "user_id"
    flat_factors = fixed_factors.select(
        join_key, *components(F.col("vectors"), settings.rank)
    )
    joined = skew.hash_join_lookup_tables(
        ratings, "triplet_id", {join_key: flat_factors}
    )
    if not skew.is_too_small_for_skew(ratings):
        # Repartition by salted key first; otherwise every task holds a partial aggregate for nearly every key.
        salting = skew.Salting.from_sample(ratings, key)
        joined = skew.repartition_for_hash_join(
            salting.spread(joined, "triplet_id"), ratings.count(), salting.columns
        )
    fitted = _fit(joined, key, flat_factors.columns[1:], settings)
    return fitted.select(key, F.col("n_rows").alias("n_triplets"), "vectors")


def train(
    ratings: DataFrame, start: Initializer, settings: AlsSettings = AlsSettings()
) -> Factors:
    """Train for ``settings.rounds`` rounds and return the user and song factors."""
    indexed = IndexedRatings.of(ratings)
    if indexed.need_blocks(settings.rank):
        with _build_rating_blocks(indexed, settings) as blocks:
            song_factors = _run_block_rounds(
                blocks, start(indexed.songs, settings.rank), settings.rounds - 1
            )
            users, songs = blocks.run_last_round(song_factors)
            return Factors(users, indexed.named(songs))
    with RatingMatrix(indexed, settings.rank) as matrix:
        songs = _run_rounds(matrix, start, settings, settings.rounds - 1)
        users = materialize(
            _fit_users(matrix, songs, settings).select("user_id", "vectors")
        )
        return Factors(users, indexed.named(_fit_songs(matrix, users, settings)))


def train_songs(
    ratings: DataFrame, start: Initializer, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Like :func:`train`, but return only the song factors and never materialize the much larger user factors."""
    indexed = IndexedRatings.of(ratings)
    if indexed.need_blocks(settings.rank):
        with _build_rating_blocks(indexed, settings) as blocks:
            songs = _run_block_rounds(
                blocks, start(indexed.songs, settings.rank), settings.rounds
            )
            return indexed.named(blocks.table(songs))
    with RatingMatrix(indexed, settings.rank) as matrix:
        return indexed.named(_run_rounds(matrix, start, settings, settings.rounds))


def train_songs_from_constant(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Train song factors with every component initialized to the same constant.

    In exact arithmetic all vectors remain multiples of (1, ..., 1), but a full-rank solve would amplify rounding
    error in other directions until it dominates the result. An equivalent rank-1 model is trained instead.
    """
    scale = math.sqrt(settings.rank)
    rank_one_factors = train_songs(
        ratings, constant_initializer(INITIAL_VALUE * scale), replace(settings, rank=1)
    )
    return _with_equal_components(rank_one_factors, settings.rank)


def resume_training(
    ratings: DataFrame, previous_model: DataFrame, settings: AlsSettings = AlsSettings()
) -> Factors:
    """Warm-start :func:`train` from a previous song model.

    If each of its vectors has equal components, train a rank-1 model as in :func:`train_songs_from_constant`.
    """
    if _has_unequal_components(previous_model):
        return train(ratings, warm_start_initializer(previous_model), settings)
    rank_one_factors = train(
        ratings,
        _norm_initializer(previous_model, settings.rank),
        replace(settings, rank=1),
    )
    return Factors(
        *(
            _with_equal_components(factors, settings.rank)
            for factors in rank_one_factors
        )
    )


def resume_song_training(
    ratings: DataFrame, previous_model: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Like :func:`resume_training`, but return only the song factors and never materialize the user factors."""
    if _has_unequal_components(previous_model):
        return train_songs(ratings, warm_start_initializer(previous_model), settings)
    rank_one_factors = train_songs(
        ratings,
        _norm_initializer(previous_model, settings.rank),
        replace(settings, rank=1),
    )
    return _with_equal_components(rank_one_factors, settings.rank)


def train_until_converged(
    ratings: DataFrame, start: Initializer, settings: AlsSettings, stop_ratio: float
) -> tuple[DataFrame, list[RoundMetrics]]:
    """Train until the objective is at least ``stop_ratio`` times its previous value, for at most ``settings.rounds``.

    The objective is the sum of squared errors plus the L2 penalties. It is derived from the aggregates used to fit
    the songs, with each user's penalty split evenly across their ratings, so it needs no extra pass over the data.
    """
    indexed, history = IndexedRatings.of(ratings), []

    def record_and_check_convergence(objective: float, mse: float) -> bool:
        history.append(RoundMetrics(len(history) + 1, objective, mse))
        logger.info("round %d: objective %.6g, mean squared error %.6g", *history[-1])
        return len(history) > 1 and objective >= stop_ratio * history[-2].objective

    if indexed.need_blocks(settings.rank):
        with _build_rating_blocks(indexed, settings) as blocks:
            song_factors = blocks.start(start(indexed.songs, settings.rank))
            for _ in range(settings.rounds):
                song_factors = blocks.run_round(song_factors)
                if record_and_check_convergence(
                    song_factors.objective,
                    song_factors.squared_error / indexed.n_ratings,
                ):
                    break
            return indexed.named(blocks.table(song_factors)), history

    squared_norm = dot(F.col("vectors"), F.col("vectors"), settings.rank)
    l2_penalty = (
        settings.penalty
        * squared_norm
        * (F.col("n_rows") if settings.penalty_per_rating else 1)
    )
    penalty_share = (l2_penalty / F.col("n_rows")).alias("penalty_share")
    ridge_loss = F.col("squared_plays") - F.col("explained")
    totals = {"squared_plays": "plays * plays", "user_penalty": "penalty_share"}
    with RatingMatrix(indexed, settings.rank) as matrix:
        songs = start(matrix.songs, settings.rank)
        for _ in range(settings.rounds):
            users = _fit_users(matrix, songs, settings).select(
                "user_id", "vectors", penalty_share
            )
            songs = _fit_songs(matrix, users, settings, totals)
            objective, mse = songs.agg(
                F.sum(ridge_loss + F.col("user_penalty")),
                F.sum(ridge_loss - l2_penalty) / F.sum("n_rows"),
            ).first()
            if objective is None or record_and_check_convergence(objective, mse):
                break
        return indexed.named(songs), history


def _has_unequal_components(model: DataFrame) -> bool:
    return not model.filter(F.array_min("vectors") < F.array_max("vectors")).isEmpty()


def _norm_initializer(model: DataFrame, full_rank: int) -> Initializer:
    signed_norm = F.col("vectors")[0] * math.sqrt(full_rank)
    return lambda songs, rank: warm_start_initializer(model)(songs, rank).withColumn(
        "vectors", F.array(signed_norm)
    )


def _with_equal_components(rank_one_factors: DataFrame, rank: int) -> DataFrame:
    return rank_one_factors.withColumn(
        "vectors", F.array_repeat(F.col("vectors")[0] / math.sqrt(rank), rank)
    )


def _build_rating_blocks(
    indexed: IndexedRatings, settings: AlsSettings
) -> RatingBlocks:
    return RatingBlocks(
        indexed,
        RegressionConfig(settings.rank, settings.penalty, settings.penalty_per_rating),
    )


def _run_block_rounds(
    blocks: RatingBlocks, initial_factors: DataFrame, rounds: int
) -> BlockedFactors:
    songs = blocks.start(initial_factors)
    for _ in range(rounds):
        songs = blocks.run_round(songs)
    return songs


def _run_rounds(
    matrix: RatingMatrix, start: Initializer, settings: AlsSettings, rounds: int
) -> DataFrame:
    songs = start(matrix.songs, settings.rank)
    for _ in range(rounds):
        songs = _fit_songs(
            matrix,
            _fit_users(matrix, songs, settings).select("user_id", "vectors"),
            settings,
        )
    return songs


def _fit_users(
    matrix: RatingMatrix, songs: DataFrame, settings: AlsSettings
) -> DataFrame:
    return _fit(matrix.with_songs(songs), "user_id", matrix.song_columns, settings)


def _fit_songs(
    matrix: RatingMatrix,
    users: DataFrame,
    settings: AlsSettings,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    joined = matrix.with_users(matrix.by_user, users)
    return materialize(_fit(joined, "song_id", matrix.user_columns, settings, totals))


def _fit(
    df: DataFrame,
    key: str,
    factor_cols: Sequence[str],
    settings: AlsSettings,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    per_rating = settings.penalty_per_rating
    return fit_ridge_per_key(
        df,
        key,
        factor_cols,
        "plays",
        settings.penalty,
        penalty_per_row=per_rating,
        totals=totals,
    )
