"""Jobs that find the most played songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.functions.chance import DEFAULT_SEED
from playlens.operators import popularity
from playlens.operators.ingest import LengthLimits
from playlens.operators.popularity import CHART_SIZE, POPULAR_PLAYS
from playlens.plans import loading
from playlens.plans.inputs import read_play_counts
from playlens.sources.store import Store

# The profile provider's user IDs are 40 characters long.
PROFILE_LIMITS = LengthLimits(user=41)


def plays_per_song(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sum the plays per song, without a popularity threshold."""
    return popularity.aggregate_song_totals(
        read_play_counts(Store(spark, data_dir, store_dir))
    )


def popular_songs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    more_than: int = POPULAR_PLAYS,
) -> DataFrame:
    """Rank every song whose plays exceed the threshold."""
    return popularity.ranking(
        read_play_counts(Store(spark, data_dir, store_dir)), more_than
    )


def popular_songs_chart(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    size: int = CHART_SIZE,
) -> DataFrame:
    """Return the top ``size`` popular songs by play count."""
    return popularity.chart(read_play_counts(Store(spark, data_dir, store_dir)), size)


def popular_songs_from_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    one_in: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the popular songs and their play counts from a random sample of the records."""
    return popularity.estimate_popular_songs(
        read_play_counts(Store(spark, data_dir, store_dir)), one_in, seed
    )


def listens_to_popular_songs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limits: LengthLimits = LengthLimits(),
) -> DataFrame:
    """Aggregate the listening log into play counts, export and load them, and rank the popular songs."""
    play_counts = loading.load_listens(Store(spark, data_dir, store_dir), limits)
    return popularity.ranking(play_counts).withColumnRenamed("plays", "total_plays")


def profile_to_popular_songs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limits: LengthLimits = PROFILE_LIMITS,
) -> DataFrame:
    """Convert and load the profile provider's play counts, and rank its popular songs."""
    store = Store(spark, data_dir, store_dir)
    return popularity.ranking(
        loading.load_export(store, loading.convert_profile(store), limits)
    )
