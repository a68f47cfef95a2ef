"""Operations on the response history (``song, songs``), which serves as a cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.messages import format_song_list


def demand(messages: DataFrame) -> DataFrame:
    """Aggregate messages to one row per requested song, so that popular songs do not skew downstream joins."""
    by_song = messages.filter("msg_key IS NOT NULL").groupBy(
        F.col("msg_key").alias("song")
    )
    return by_song.agg(
        F.count("*").alias("n_requests"), F.min("msg_seq").alias("first_msg_seq")
    )


def find_cache_hits(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Return the requested songs found in the cache, with their cached responses."""
    return (
        demand(messages)
        .join(history, "song")
        .select(
            "song",
            "n_requests",
            F.size("songs").alias("n_related"),
            format_song_list(F.col("songs")).alias("related"),
        )
    )


def find_cache_misses(
    messages: DataFrame, history: DataFrame, model: DataFrame
) -> DataFrame:
    """Return the requested songs missing from the cache, with an ``in_model`` flag."""
    model_songs = model.select("song", F.lit(True).alias("in_model"))
    return (
        demand(messages)
        .join(history, "song", "left_anti")
        .join(model_songs, "song", "left")
        .fillna({"in_model": False})
    )


def entries(history: DataFrame) -> DataFrame:
    """Explode each response into ``song, place, related_song`` rows, keeping any other columns."""
    passthrough_cols = history.drop("song", "songs").columns
    exploded = history.select(
        "song", F.posexplode("songs").alias("place", "related_song"), *passthrough_cols
    )
    return exploded.withColumn("place", F.col("place") + 1)


def from_entries(df: DataFrame) -> DataFrame:
    """Rebuild each song's ordered ``songs`` list. This is the inverse of :func:`entries`."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("place", "related_song")))
    return df.groupBy("song").agg(sorted_entries["related_song"].alias("songs"))


def compare_with_refresh(history: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return each cached song's refresh ``outcome``, number of retained entries and resulting ``songs``."""
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(new.isNull(), "not_in_model")
        .when(old == new, "unchanged")
        .otherwise("changed")
    )
    updated = F.coalesce(new, old)
    joined = history.withColumnRenamed("songs", "old").join(
        refreshed.withColumnRenamed("songs", "new"), "song", "left"
    )
    return joined.select(
        "song",
        outcome.alias("outcome"),
        F.size(F.array_intersect(old, updated)).alias("n_kept"),
        updated.alias("songs"),
    )
