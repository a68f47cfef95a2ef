"""Read stored factor vectors and use them to predict play counts.

A factor table has a key (``user_id`` or ``song``) and a ``vectors`` column of type ``array<double>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import components, dot, has_finite_prefix
from playlens.operators import skew

# Number of latent factors per user and song in the served model.
RANK = 5


def filter_servable(factors: DataFrame, rank: int = RANK) -> DataFrame:
    """Keep rows whose vector starts with ``rank`` finite values, and truncate the vectors to that length."""
    return factors.filter(has_finite_prefix(F.col("vectors"), rank)).withColumn(
        "vectors", F.slice("vectors", 1, rank)
    )


def audit_vectors(factors: DataFrame, rank: int = RANK) -> DataFrame:
    """Validate each song's vector, returning a ``verdict`` and, if the vector is servable, its factors."""
    vector = F.col("vectors")
    is_servable = has_finite_prefix(vector, rank)
    verdict = (
        F.when(F.size(vector) < rank, "too_short")
        .when(is_servable, "ok")
        .otherwise("not_finite")
    )
    factor_cols = components(F.when(is_servable, vector), rank)
    return factors.select(
        "song", F.size(vector).alias("n_values"), verdict.alias("verdict"), *factor_cols
    )


def vectors_to_columns(factors: DataFrame, rank: int = RANK) -> DataFrame:
    """Expand ``vectors`` into the columns ``f0``, ``f1`` and so on."""
    return factors.select("*", *components(F.col("vectors"), rank)).drop("vectors")


def union_users_and_songs(users: DataFrame, songs: DataFrame) -> DataFrame:
    """Union a user table and a song table, keyed by ``side`` and ``entity_id``."""

    def label_side(side: str, df: DataFrame, key: str) -> DataFrame:
        return df.withColumnRenamed(key, "entity_id").select(
            F.lit(side).alias("side"), "*"
        )

    return label_side("user", users, "user_id").unionByName(
        label_side("song", songs, "song")
    )


def with_factors(
    ratings: DataFrame, users: DataFrame, songs: DataFrame, keep_unknown: bool = True
) -> DataFrame:
    """Join the factor vectors ``of_user`` and ``of_song`` to the ratings. Hot keys are salted by ``triplet_id``.

    Songs are joined first: their vectors repeat more often and so compress better, and the long song names
    may not be needed after that join.
    """
    factors = {
        "song": songs.select("song", F.col("vectors").alias("of_song")),
        "user_id": users.select("user_id", F.col("vectors").alias("of_user")),
    }
    return skew.hash_join_lookup_tables(
        ratings, "triplet_id", factors, "left" if keep_unknown else "inner"
    )


def predict(
    ratings: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    rank: int = RANK,
    keep_unknown: bool = True,
) -> DataFrame:
    """Add ``predicted``, the dot product of the user and song vectors.

    Ratings missing either vector get a null prediction, or are dropped if ``keep_unknown`` is false.
    """
    joined = with_factors(ratings, users, songs, keep_unknown)
    return joined.select(
        *ratings.columns,
        dot(F.col("of_user"), F.col("of_song"), rank).alias("predicted"),
    )


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the counts of scored and unscored ratings and the mean squared error."""
    error = F.col("plays") - F.col("predicted")
    return predictions.agg(
        F.count("predicted").alias("n_scored"),
        F.count_if(F.col("predicted").isNull()).alias("n_unscored"),
        F.avg(error * error).alias("mse"),
    )
