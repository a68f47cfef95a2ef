"""Total plays per song and popularity rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators import sampling
from playlens.operators.ordering import number_rows, top_rows
from playlens.operators.triplets import plays

# A song is popular when its total plays exceed POPULAR_PLAYS. The chart lists the top CHART_SIZE of them.
POPULAR_PLAYS = 150
CHART_SIZE = 100


def aggregate_song_totals(triplets: DataFrame) -> DataFrame:
    """Return ``song, plays, n_triplets``, aggregated over records with a non-null song and a valid play count.

    Map-side aggregation means that even a hot song shuffles only one row per task.
    """
    return (
        triplets.filter("song IS NOT NULL")
        .select("song", plays().alias("counted"))
        .groupBy("song")
        .agg(F.sum("counted").alias("plays"), F.count("counted").alias("n_triplets"))
        .filter("n_triplets > 0")
    )


def get_popular_songs(triplets: DataFrame, threshold: int = POPULAR_PLAYS) -> DataFrame:
    """Return ``song, plays`` for songs with more than ``threshold`` plays, unsorted."""
    return (
        aggregate_song_totals(triplets)
        .filter(F.col("plays") > threshold)
        .select("song", "plays")
    )


def ranking(triplets: DataFrame, threshold: int = POPULAR_PLAYS) -> DataFrame:
    """Rank all popular songs by total plays and return ``song, plays, place``."""
    return number_rows(
        get_popular_songs(triplets, threshold), _popularity_sort_order(), "place"
    )


def with_popularity_rank(
    totals_df: DataFrame, threshold: int = POPULAR_PLAYS
) -> DataFrame:
    """Add the popularity rank as ``place``, null for songs that are not popular. Expects one ``song, plays`` row per song."""
    is_popular = F.col("plays") > threshold
    ranked_df = number_rows(
        totals_df.filter(is_popular), _popularity_sort_order(), "place"
    )
    return ranked_df.unionByName(
        totals_df.filter(~is_popular), allowMissingColumns=True
    )


def chart(
    triplets: DataFrame, size: int = CHART_SIZE, threshold: int = POPULAR_PLAYS
) -> DataFrame:
    """Return ``place, song, plays`` for the ``size`` most played popular songs."""
    return top_rows(
        get_popular_songs(triplets, threshold), _popularity_sort_order(), size
    ).select("place", "song", "plays")


def estimate_popular_songs(
    triplets: DataFrame,
    downsample_factor: int,
    seed: int,
    threshold: int = POPULAR_PLAYS,
) -> DataFrame:
    """Return ``song, est_plays`` for songs estimated to be popular from a ``1 / downsample_factor`` Bernoulli sample."""
    totals_df = aggregate_song_totals(
        sampling.sample_bernoulli(triplets, "triplet_id", 1 / downsample_factor, seed)
    )
    estimates_df = totals_df.select(
        "song", (F.col("plays") * downsample_factor).alias("est_plays")
    )
    return estimates_df.filter(F.col("est_plays") > threshold)


def _popularity_sort_order() -> list[Column]:
    return [F.desc("plays"), F.asc("song")]
