"""Batch jobs that recommend songs from the stored model and maintain the request history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import schemas
from playlens.functions.messages import format_song_list
from playlens.operators import history, listens, model, popularity, related
from playlens.operators.related import RelatedSongsIndex
from playlens.plans.inputs import (
    model_rank,
    read_play_counts,
    requests,
    read_song_model,
    user_model,
)
from playlens.session import materialize, materialize_as_parquet
from playlens.sources.store import Store


def load_song_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the stored song vectors, labeling each as servable, too short or non-finite."""
    store = Store(spark, data_dir, store_dir)
    return model.audit_vectors(store.read(schemas.SONG_VECTORS), model_rank(store))


def answer_song_request(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    song: str | None = None,
) -> DataFrame:
    """Find the nearest neighbors of ``song`` (default: the first startup song) and upsert them into the history."""
    store = Store(spark, data_dir, store_dir)
    neighbors = materialize(
        related.find_nearest_songs(read_song_model(store), _resolve_song(store, song))
    )
    if not neighbors.isEmpty():
        store.table(schemas.REQUEST_HISTORY).upsert(history.from_entries(neighbors))
    return neighbors


def rank_catalog_by_distance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    song: str | None = None,
) -> DataFrame:
    """Rank all songs by distance from ``song`` (default: the first startup song)."""
    store = Store(spark, data_dir, store_dir)
    return model.vectors_to_columns(
        related.rank_by_distance(read_song_model(store), _resolve_song(store, song)),
        model_rank(store),
    )


def related_songs_for_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    size: int = related.ANSWER_SIZE,
    include_self: bool = True,
) -> DataFrame:
    """Find the nearest neighbors of every song in the request log in a single batch."""
    store = Store(spark, data_dir, store_dir)
    return related.explode_matches(
        RelatedSongsIndex(read_song_model(store), size).matches(
            requests(store), include_self
        )
    )


def related_songs_cosine(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    size: int = related.COSINE_LIST_SIZE,
) -> DataFrame:
    """Find the songs most similar to each startup song by cosine similarity, which ignores play volume."""
    store = Store(spark, data_dir, store_dir)
    return related.find_similar_by_cosine(
        read_song_model(store),
        store.source(schemas.STARTUP_SONGS),
        size,
        model_rank(store),
    )


def related_songs_all_approx(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    slack: float = 1.0,
) -> DataFrame:
    """Save the nearest neighbors of every song. Exact at any scale, unless ``slack`` trades accuracy for speed.

    The squared distance at each rank is at most ``slack`` times that of the true neighbor at that rank.
    """
    store = Store(spark, data_dir, store_dir)
    matches = RelatedSongsIndex(read_song_model(store), slack=slack).matches()
    neighbor_lists = matches.select(
        "song",
        F.col("matches.song").alias("songs"),
        F.col("matches.score").alias("distances"),
    )
    matches_col = F.arrays_zip(
        F.col("songs").alias("song"), F.col("distances").alias("score")
    )
    return related.explode_matches(
        store.save(schemas.RELATED_SONGS, neighbor_lists).select(
            "song", matches_col.alias("matches")
        )
    )


def recommend_songs_per_user(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    size: int = related.USER_LIST_SIZE,
) -> DataFrame:
    """Recommend the unplayed songs with the highest predicted play counts for each user."""
    store = Store(spark, data_dir, store_dir)
    return related.recommend(
        user_model(store), read_song_model(store), read_play_counts(store), size
    )


def recommendation_hit_rate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    size: int = related.USER_LIST_SIZE,
) -> DataFrame:
    """Compute the recommendation hit rate at each rank for the users in the listening log.

    The log is not included in the play counts, so this measures ranking quality on held-out data rather than
    prediction error.
    """
    store = Store(spark, data_dir, store_dir)
    listen_counts = materialize_as_parquet(
        listens.count_plays(store.source(schemas.LISTENS))
    )
    user_factors = user_model(store).join(
        listen_counts.select("user_id").distinct(), "user_id", "left_semi"
    )
    recommendations = related.recommend(
        user_factors, read_song_model(store), read_play_counts(store), size
    )
    return related.compute_hit_rates(recommendations, listen_counts)


def related_for_popular_songs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Warm the history cache with recommendations for the most popular songs."""
    store = Store(spark, data_dir, store_dir)
    top_songs = popularity.chart(read_play_counts(store))
    top_songs = materialize(
        top_songs.select("song", F.col("place").alias("chart_place"))
    )
    matches = materialize(
        top_songs.join(
            RelatedSongsIndex(read_song_model(store)).matches(top_songs), "song"
        )
    )
    store.table(schemas.REQUEST_HISTORY).upsert(related.to_song_lists(matches))
    return related.explode_matches(matches)


def refresh_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute the cached recommendations after a model update and report how much each list changed."""
    store = Store(spark, data_dir, store_dir)
    history_table = store.table(schemas.REQUEST_HISTORY)
    history_df = history_table.read()
    comparison = materialize(
        history.compare_with_refresh(
            history_df, RelatedSongsIndex(read_song_model(store)).answers(history_df)
        )
    )
    history_table.upsert(comparison.filter("outcome = 'changed'"))
    return comparison.select(
        "song", "outcome", "n_kept", format_song_list(F.col("songs")).alias("related")
    )


def history_cache_hits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the requested songs found in the history cache, with their recommendations and request counts."""
    store = Store(spark, data_dir, store_dir)
    return history.find_cache_hits(
        store.source(schemas.SONG_REQUESTS), store.table(schemas.REQUEST_HISTORY).read()
    )


def history_cache_misses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the requested songs missing from the history cache, flagging whether each is in the model."""
    store = Store(spark, data_dir, store_dir)
    history_df = store.table(schemas.REQUEST_HISTORY).read()
    return history.find_cache_misses(
        store.source(schemas.SONG_REQUESTS), history_df, read_song_model(store)
    )


def _resolve_song(store: Store, song: str | None) -> str | None:
    if song is not None:
        return song
    return (
        store.source(schemas.STARTUP_SONGS).agg(F.min_by("song", "line_no")).first()[0]
    )
