"""Jobs that train latent factor models on the play counts and evaluate their predictions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import schemas
from playlens.functions.chance import DEFAULT_SEED
from playlens.functions.vectors import components
from playlens.operators import als, listens, model, popularity, sampling, skew, triplets
from playlens.operators.als import AlsSettings, Factors
from playlens.operators.ingest import LengthLimits
from playlens.operators.rating_matrix import choose_compact_song_key
from playlens.plans import loading
from playlens.plans.inputs import (
    ModelMetadata,
    model_rank,
    read_ratings,
    read_song_model,
    user_model,
)
from playlens.plans.sampling import DEVELOPMENT_SHARE, store_sample
from playlens.session import materialize, materialize_as_parquet
from playlens.sources.files import create_small_df
from playlens.sources.store import Store

logger = logging.getLogger(__name__)


def train_song_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train the song model with constant initialization and overwrite the stored model.

    Constant initialization makes all of a song's factors equal; :func:`als_varied_start` gives a more expressive model.
    """
    store = Store(spark, data_dir, store_dir)
    return model.vectors_to_columns(
        retrain(store, read_ratings(store), settings), settings.rank
    )


def listens_to_song_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limits: LengthLimits = LengthLimits(),
) -> DataFrame:
    """Rebuild the stored play counts from the listening log, then train and save the song model."""
    store = Store(spark, data_dir, store_dir)
    return model.vectors_to_columns(
        retrain(store, triplets.get_valid_ratings(loading.load_listens(store, limits)))
    )


def train_on_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    share: float = DEVELOPMENT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample the development table and train a trial model on it, leaving the serving model unchanged.

    Returns the training records, each with its song's ``factor``.
    """
    store = Store(spark, data_dir, store_dir)
    sampled_ratings = triplets.get_valid_ratings(store_sample(store, share, seed))
    trial_model = store.save(
        schemas.TRIAL_SONG_VECTORS, als.train_songs_from_constant(sampled_ratings)
    )
    factors = trial_model.select("song", F.col("vectors")[0].alias("factor"))
    return skew.join_lookup_tables(
        sampled_ratings, "triplet_id", {"song": factors}
    ).select("triplet_id", "song", "plays", "factor")


def als_varied_start(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train and save user and song factors, using non-constant initialization to break symmetry between factors."""
    store = Store(spark, data_dir, store_dir)
    saved_factors = _replace_user_and_song_models(
        store, als.train(read_ratings(store), als.varied_start, settings), settings.rank
    )
    return model.vectors_to_columns(
        model.union_users_and_songs(*saved_factors), settings.rank
    )


def als_warm_start(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Retrain the stored song model, warm-starting from its current factors. Songs with no plays are dropped."""
    store = Store(spark, data_dir, store_dir)
    previous_model = materialize(
        model.filter_servable(store.read(schemas.SONG_VECTORS), settings.rank)
    )
    song_factors = als.resume_song_training(
        read_ratings(store), previous_model, settings
    )
    saved_model = _replace_song_model(store, song_factors, settings.rank)
    flagged = saved_model.join(
        previous_model.select("song", F.lit(True).alias("was_known")), "song", "left"
    )
    return model.vectors_to_columns(flagged.fillna({"was_known": False}), settings.rank)


def merge_rank_and_retrain(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    delivery: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Idempotently merge a batch of listens into the store, then retrain the user and song factors.

    Training warm-starts from the stored song model. Returns every played song with its ``plays``, its rank (``place``)
    if it is popular, its new factors, and the total plays that the saved factors predict for its listeners.
    """
    store = Store(spark, data_dir, store_dir)
    loading.merge_delivery(store, delivery)
    merged_ratings = listens.as_ratings(
        materialize_as_parquet(read_ratings(store).drop("triplet_id"))
    )
    previous_model = materialize(
        model.filter_servable(store.table(schemas.SONG_VECTORS).read(), settings.rank)
    )
    _replace_user_and_song_models(
        store,
        als.resume_training(merged_ratings, previous_model, settings),
        settings.rank,
    )
    ranked_songs = popularity.with_popularity_rank(
        materialize_as_parquet(_predict_per_song(store, merged_ratings))
    )
    return ranked_songs.select(
        "song",
        "plays",
        "place",
        *components(F.col("vectors"), settings.rank),
        "predicted_plays",
    )


def als_until_converged(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    settings: AlsSettings = AlsSettings(rounds=20),
    stop_ratio: float = 0.98,
) -> DataFrame:
    """Train until the objective converges, save the song factors and return per-iteration metrics."""
    store = Store(spark, data_dir, store_dir)
    song_factors, metrics = als.train_until_converged(
        read_ratings(store), als.varied_start, settings, stop_ratio
    )
    _replace_song_model(store, song_factors, settings.rank)
    metrics_schema = schemas.record(
        round_no=schemas.INT, objective=schemas.DOUBLE, mse=schemas.DOUBLE
    )
    return create_small_df(spark, metrics, metrics_schema)


def als_user_step(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit every user's factors against the stored song model, folding in new users without retraining."""
    store = Store(spark, data_dir, store_dir)
    return _fit_side(store, "user_id", read_song_model(store))


def als_song_step(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit every played song's factors against the stored user factors, folding in new songs without retraining."""
    store = Store(spark, data_dir, store_dir)
    return _fit_side(store, "song", user_model(store))


def als_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    share: float = 0.1,
    seed: int = DEFAULT_SEED,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Hold out a random fraction of the records, train on the rest and score the holdout to measure generalization.

    ``predicted`` is null for users or songs absent from the training set. The prediction error is logged.
    """
    train_df, holdout_df = sampling.split_holdout(
        read_ratings(Store(spark, data_dir, store_dir)), "triplet_id", share, seed
    )
    predictions = model.predict(
        holdout_df, *als.train(train_df, als.varied_start, settings), settings.rank
    )
    predictions = materialize(predictions.select("triplet_id", "plays", "predicted"))
    logger.info(
        "held-out records: %s", model.prediction_error(predictions).first().asDict()
    )
    return predictions


def predict_play_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the play count of every record whose user and song are both in the stored model."""
    store = Store(spark, data_dir, store_dir)
    return _predict(store, read_ratings(store), keep_unknown=False)


def predict_listened_pairs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return actual and predicted plays for every (user, song) pair in the listening log.

    The stored model was not trained on these plays. ``predicted`` is null if the user or song is not in the model.
    """
    store = Store(spark, data_dir, store_dir)
    listen_counts = materialize_as_parquet(
        listens.count_plays(store.source(schemas.LISTENS))
    )
    return _predict(store, listens.as_ratings(listen_counts)).drop("triplet_id")


def stored_model_error(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the stored model's coverage and mean squared error, to help decide when to retrain."""
    store = Store(spark, data_dir, store_dir)
    return model.prediction_error(_predict(store, read_ratings(store)))


def retrain(
    store: Store, valid_ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Train the serving model on ``valid_ratings``, save it and return the saved table."""
    saved_model = _replace_song_model(
        store, als.train_songs_from_constant(valid_ratings, settings), settings.rank
    )
    logger.info("trained %d songs", saved_model.count())
    return saved_model


def _replace_song_model(store: Store, songs: DataFrame, rank: int) -> DataFrame:
    """Overwrite the song model, saving metadata first so that readers know its rank and ignore stale user factors."""
    ModelMetadata(rank, users_match=False).save(store)
    return store.save(schemas.SONG_VECTORS, songs)


def _replace_user_and_song_models(store: Store, factors: Factors, rank: int) -> Factors:
    """Overwrite both factor tables. Until both are saved, the metadata prevents jobs from multiplying them."""
    song_factors = _replace_song_model(store, factors.songs, rank)
    user_factors = store.save(schemas.USER_VECTORS, factors.users)
    ModelMetadata(rank, users_match=True).save(store)
    return Factors(user_factors, song_factors)


def _fit_side(store: Store, key: str, fixed_factors: DataFrame) -> DataFrame:
    settings = AlsSettings(rank=model_rank(store))
    return model.vectors_to_columns(
        als.fit_side(read_ratings(store), key, fixed_factors, settings), settings.rank
    )


def _predict(store: Store, ratings: DataFrame, keep_unknown: bool = True) -> DataFrame:
    return model.predict(
        ratings,
        user_model(store),
        read_song_model(store),
        model_rank(store),
        keep_unknown,
    )


def _predict_per_song(store: Store, train_df: DataFrame) -> DataFrame:
    """Return the stored song model with each song's total ``plays`` and ``predicted_plays``.

    Joins use a compact song key, so only the model side carries the long song names.
    """
    song_key = choose_compact_song_key(store.read(schemas.SONG_VECTORS))
    song_factors = read_song_model(store).withColumns(
        {"name": F.col("song"), "song": song_key}
    )
    predictions = model.predict(
        train_df.withColumn("song", song_key),
        user_model(store),
        song_factors,
        model_rank(store),
    )
    totals = predictions.groupBy("song").agg(
        F.sum("plays").alias("plays"), F.sum("predicted").alias("predicted_plays")
    )
    return (
        totals.join(song_factors, "song").drop("song").withColumnRenamed("name", "song")
    )
