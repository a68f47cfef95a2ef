"""A factorization machine whose only features are a user and a song.

The score reduces to the dot product of their vectors. With one vector per user and per song, there are
far too many to average across shards, so training alternates between the two sides as in ALS. Each step
minimises a quadratic upper bound on the log-loss (Jaakkola and Jordan, 2000), so the regularised loss never
increases and there is no learning rate to tune.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.chance import DEFAULT_SEED
from playlens.operators.als import Factors, random_initializer
from playlens.operators.fm import FACTORS
from playlens.operators.rating_blocks import RatingBlocks, RegressionConfig
from playlens.operators.rating_matrix import IndexedRatings, RatingMatrix
from playlens.operators.ridge import fit_ridge_per_key
from playlens.session import materialize_as_parquet

ROUNDS = 3
PENALTY = 0.1


def fit(
    ratings: DataFrame,
    is_positive: Column,
    rounds: int = ROUNDS,
    seed: int = DEFAULT_SEED,
    factors: int = FACTORS,
) -> Factors:
    """Fit user and song vectors to ratings. ``is_positive`` is a predicate on ``plays`` that defines the label."""
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    indexed = IndexedRatings.of(ratings)
    if indexed.need_blocks(factors):
        return _fit_in_blocks(indexed, is_positive, rounds, seed, factors)
    with RatingMatrix(indexed, factors) as matrix:
        n_positive, n_negative = matrix.by_user.agg(
            F.count_if(is_positive), F.count_if(~is_positive)
        ).first()
        overall_log_odds = F.lit(math.log((n_positive + 1) / (n_negative + 1)))
        score = F.expr(
            " + ".join(
                f"{u} * {s}" for u, s in zip(matrix.user_columns, matrix.song_columns)
            )
        )

        users, songs = None, random_initializer(seed)(matrix.songs, factors)
        for _ in range(rounds):
            joined = matrix.with_songs(songs)
            inputs, prev_score = (
                (joined, overall_log_odds)
                if users is None
                else (matrix.with_users(joined, users), score)
            )
            users = _improve(
                inputs, "user_id", matrix.song_columns, is_positive, prev_score
            )
            songs = _improve(
                matrix.with_users(joined, users),
                "song_id",
                matrix.user_columns,
                is_positive,
                score,
            )
        return Factors(users, indexed.named(songs))


def _fit_in_blocks(
    indexed: IndexedRatings, is_positive: Column, rounds: int, seed: int, factors: int
) -> Factors:
    """Run the same algorithm on large inputs, exchanging factors between blocks to avoid a driver broadcast."""
    n_positive, n_negative = indexed.rows.agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).first()
    overall_log_odds = math.log((n_positive + 1) / (n_negative + 1))

    def compute_quadratic_bound(
        sign: np.ndarray, score: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        abs_score = np.maximum(
            np.abs(overall_log_odds if score is None else score), 1e-8
        )
        curvature = np.tanh(abs_score / 2) / (4 * abs_score)
        return curvature, 0.25 * sign / curvature

    signed = indexed._replace(
        rows=indexed.rows.withColumn("plays", F.when(is_positive, 1.0).otherwise(-1.0))
    )
    with RatingBlocks(
        signed, RegressionConfig(factors, PENALTY, reweigh=compute_quadratic_bound)
    ) as blocks:
        users, songs = None, blocks.start(
            random_initializer(seed)(indexed.songs, factors)
        )
        for _ in range(rounds):
            users = blocks.fit(songs, users)
            songs = blocks.fit(users, songs)
        return Factors(blocks.table(users), indexed.named(blocks.table(songs)))


def _improve(
    ratings: DataFrame,
    key: str,
    fixed_cols: Sequence[str],
    is_positive: Column,
    score: Column,
) -> DataFrame:
    """Fit one vector per key by minimising the quadratic upper bound tangent to the log-loss at ``score``."""
    curvature = F.when(
        F.abs("score") > 1e-8, F.tanh(F.col("score") / 2) / (4 * F.col("score"))
    ).otherwise(1 / 8)
    target = F.when(is_positive, 0.25).otherwise(-0.25) / F.col("curvature")
    with_bounds = (
        ratings.withColumn("score", score)
        .withColumn("curvature", curvature)
        .withColumn("target", target)
    )
    fitted = fit_ridge_per_key(
        with_bounds, key, fixed_cols, "target", PENALTY, weight="curvature"
    )
    # Use Parquet because a checkpoint would retain the join size estimates, which compound across iterations.
    return materialize_as_parquet(fitted.select(key, "vectors"))
