"""Aggregate listen events into play counts per user and song."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.chance import summable_hash
from playlens.functions.text import song_key
from playlens.operators import skew
from playlens.operators.sieve import prefilter_by_keys
from playlens.session import materialize_and_release_shuffle, will_be_broadcast

USER_SONG_KEYS = ["user_id", "song"]


def played_pairs(listens: DataFrame) -> DataFrame:
    """Return ``user_id, song`` for every listen with a non-empty user, artist and track."""
    valid_listens = listens.filter(
        "user_id != '' AND artist_name != '' AND track_name != ''"
    )
    return valid_listens.select(
        "user_id", song_key(F.col("artist_name"), F.col("track_name")).alias("song")
    )


def count_plays(listens: DataFrame) -> DataFrame:
    """Aggregate :func:`played_pairs` into ``user_id, song, plays``. Supports batch and streaming input."""
    return (
        played_pairs(listens).groupBy(USER_SONG_KEYS).agg(F.count("*").alias("plays"))
    )


def rated_or_played_pairs(ratings: DataFrame, listens: DataFrame) -> DataFrame:
    """Return ``user_id, song, is_rated`` for each distinct pair that has a rating or a listen."""
    rated = ratings.selectExpr(*USER_SONG_KEYS, "true AS is_rated")
    played = played_pairs(listens).selectExpr(*USER_SONG_KEYS, "false")
    return (
        _repartition_by_pair(rated.union(played))
        .groupBy(USER_SONG_KEYS)
        .agg(F.bool_or("is_rated").alias("is_rated"))
    )


def fingerprint(listens: DataFrame) -> str:
    """Compute a content-based delivery ID that is independent of row order and file layout."""
    n_rows, checksum = listens.agg(
        F.count("*"), F.sum(summable_hash(*listens.columns))
    ).first()
    return f"{n_rows}-{int(checksum or 0) % 2**64:016x}"


def build_initial_totals(ratings: DataFrame) -> DataFrame:
    """Sum plays per user and song to initialise the totals before any delivery is applied.

    Rows are clustered by song so that long song names compress well in files and later shuffles.
    """
    salting = skew.Salting.from_sample(ratings, "song")
    salted = salting.spread(ratings, "user_id")
    if not skew.is_too_small_for_skew(ratings):
        salted = skew.repartition_for_hash_join(
            salted, ratings.count(), salting.columns
        )
    summed = salted.groupBy(*salting.columns, "user_id").agg(
        F.sum("plays").alias("plays")
    )
    totals = summed.select(*USER_SONG_KEYS, "plays").sortWithinPartitions(
        "song", "user_id"
    )
    return totals.withColumns(
        dict.fromkeys(("last_delivery", "last_change"), F.lit(None).cast("string"))
    )


def compute_updated_totals(
    totals: DataFrame, listens: DataFrame, delivery_id: str
) -> DataFrame:
    """Compute the totals to upsert for the user-song pairs in a delivery of listens.

    The delivery's counts are materialized first so Spark knows whether it can broadcast them and avoid shuffling
    the totals. If it cannot, the totals are prefiltered so that only potential matches are shuffled.
    """
    delivery_counts = materialize_and_release_shuffle(
        _repartition_by_pair(played_pairs(listens))
        .groupBy(USER_SONG_KEYS)
        .agg(F.count("*").alias("plays"))
    )
    previous_totals = totals.select(*USER_SONG_KEYS, F.col("plays").alias("before"))
    if will_be_broadcast(delivery_counts):
        joined = delivery_counts.join(
            previous_totals.join(delivery_counts, USER_SONG_KEYS, "left_semi"),
            USER_SONG_KEYS,
            "left",
        )
    else:
        n_pairs = delivery_counts.count()
        joined = skew.hash_join(
            prefilter_by_keys(
                previous_totals, delivery_counts, n_pairs, USER_SONG_KEYS
            )[0],
            delivery_counts,
            n_pairs,
            USER_SONG_KEYS,
            "right",
        )
    return joined.select(
        *USER_SONG_KEYS,
        (F.col("plays") + F.coalesce("before", F.lit(0))).alias("plays"),
        F.lit(delivery_id).alias("last_delivery"),
        F.when(F.col("before").isNull(), "inserted")
        .otherwise("updated")
        .alias("last_change"),
    )


def as_ratings(totals: DataFrame) -> DataFrame:
    """Convert totals to the ratings schema used for training. ``triplet_id`` is a hash of the user and song."""
    return totals.select(
        F.xxhash64(*USER_SONG_KEYS).alias("triplet_id"), *USER_SONG_KEYS, "plays"
    )


def as_triplets(totals: DataFrame) -> DataFrame:
    """Convert totals to the stored triplet schema, clamping play counts to the signed 32-bit range."""
    clamped_plays = F.greatest(F.least("plays", F.lit(2**31 - 1)), F.lit(-(2**31)))
    return as_ratings(totals).select(
        "triplet_id", *USER_SONG_KEYS, clamped_plays.cast("string").alias("play_count")
    )


def delivery_outcomes(totals: DataFrame, delivery_id: str) -> DataFrame:
    """Label each total as inserted, updated or unchanged by the latest delivery."""
    outcome = F.when(
        F.col("last_delivery") == delivery_id, F.col("last_change")
    ).otherwise("unchanged")
    return totals.select(*USER_SONG_KEYS, "plays", outcome.alias("outcome"))


def _repartition_by_pair(df: DataFrame) -> DataFrame:
    """Repartition large inputs by user and song into partitions of bounded size.

    The key has such high cardinality that map-side aggregation during the scan would spill.
    """
    return (
        df
        if skew.is_too_small_for_skew(df)
        else skew.repartition_for_hash_join(df, df.count(), USER_SONG_KEYS)
    )
