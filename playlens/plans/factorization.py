"""Jobs that score, evaluate and train factorization machines for play/skip classification."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.chance import DEFAULT_SEED
from playlens.functions.logistic import sigmoid
from playlens.functions.vectors import components
from playlens.operators import model, sampling
from playlens.operators.fm import FACTORS, baseline, pairs, scoring, selection, training
from playlens.operators.fm.descent import SgdSettings
from playlens.operators.triplets import FREQUENT_PLAYS
from playlens.plans.inputs import read_ratings
from playlens.schemas import DOUBLE, FM_SAMPLES, FM_WEIGHTS, INT, LONG, record
from playlens.sources.files import create_small_df
from playlens.sources.store import Store

logger = logging.getLogger(__name__)

SHUFFLED = SgdSettings(shuffle_seed=DEFAULT_SEED)


def fm_predict(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict each sample's play-through probability using the stored weights."""
    store = Store(spark, data_dir, store_dir)
    return scoring.predict(store.source(FM_SAMPLES), *_stored(store)).drop(
        "is_positive"
    )


def fm_logloss(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate the stored weights by their mean log-loss over all samples."""
    store = Store(spark, data_dir, store_dir)
    return scoring.evaluate(store.source(FM_SAMPLES), *_stored(store))


def fm_gradient(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    penalty: float = 0.01,
) -> DataFrame:
    """Compute the full-batch gradient of the regularised loss at the stored weights."""
    store = Store(spark, data_dir, store_dir)
    weights, factors = _stored(store)
    return scoring.gradient(store.source(FM_SAMPLES), weights, penalty, factors)


def fm_sgd_round(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    ids_per_shard: int = 1000,
    settings: SgdSettings = SgdSettings(),
) -> DataFrame:
    """Return the weights after one deterministic SGD round, without saving them."""
    store = Store(spark, data_dir, store_dir)
    shard, (weights, factors) = training.shards_by_id(ids_per_shard), _stored(store)
    return _expand_weight_columns(
        training.train(store.source(FM_SAMPLES), weights, shard, 1, settings, factors),
        factors,
    )


def fm_train(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rounds: int = training.ROUNDS,
    settings: SgdSettings = SHUFFLED,
    seed: int = DEFAULT_SEED,
    factors: int | None = None,
) -> DataFrame:
    """Resume training from the stored weights with parameter averaging over random shards, and overwrite them.

    ``factors`` changes the number of weights per feature; the other jobs infer it from the stored weights.
    """
    store = Store(spark, data_dir, store_dir)
    samples, (weights, factors) = store.source(FM_SAMPLES), _stored(
        store, factors, seed
    )
    trained = training.train(
        samples,
        weights,
        training.random_shards(samples.count(), seed),
        rounds,
        settings,
        factors,
    )
    return _expand_weight_columns(store.save(FM_WEIGHTS, trained), factors)


def fm_training_curve(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rounds: int = training.ROUNDS,
    settings: SgdSettings = SHUFFLED,
    seed: int = DEFAULT_SEED,
    factors: int | None = None,
) -> DataFrame:
    """Train with a random 10% holdout and return training and validation loss per round, to detect overfitting."""
    store = Store(spark, data_dir, store_dir)
    samples = store.source(FM_SAMPLES)
    n_samples = samples.count()
    is_validation = sampling.build_exact_sample_filter(
        samples, "sample_id", n_samples // 10, seed
    )
    shard, (weights, factors) = training.random_shards(n_samples, seed), _stored(
        store, factors, seed
    )
    with training.ShardedTrainer(
        samples, weights, shard, settings, ~is_validation, factors
    ) as trainer:
        history = training.train_with_loss_history(trainer, rounds)
    rows = [
        (round_no, trainer.n_train, trainer.n_valid, *losses)
        for round_no, losses in enumerate(history)
    ]
    schema = record(
        round_no=INT,
        n_train=LONG,
        n_valid=LONG,
        train_logloss=DOUBLE,
        valid_logloss=DOUBLE,
    )
    return create_small_df(spark, rows, schema)


def fm_choose_factor_length(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lengths: Sequence[int] = (2, 4, 8),
    rounds: int = training.ROUNDS,
    settings: SgdSettings = SHUFFLED,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train one model per factor length and select the best by validation loss on a random 10% holdout.

    Returns each model's predicted probability for every sample, with its ``valid_logloss`` and ``is_chosen`` flag.
    Logs each model's training and validation loss. Nothing is saved.
    """
    samples = Store(spark, data_dir, store_dir).source(FM_SAMPLES)
    is_validation = sampling.build_exact_sample_filter(
        samples, "sample_id", samples.count() // 10, seed
    )
    candidates = selection.train_candidates(
        samples.filter(~is_validation), lengths, rounds, settings, seed
    )
    scored = selection.scores(samples, candidates, is_validation)
    losses_by_length = selection.losses(scored)
    length = F.col("factor_length")
    valid_logloss = F.lit(None).cast(DOUBLE)
    for factors, losses in losses_by_length.items():
        logger.info(
            "%d factors: training loss %s, validation loss %s", factors, *losses
        )
        valid_logloss = F.when(length == factors, losses.valid).otherwise(valid_logloss)
    return scored.select(
        length,
        "sample_id",
        "is_validation",
        sigmoid(F.col("score")).alias("probability"),
        valid_logloss.alias("valid_logloss"),
        length.eqNullSafe(selection.select_best_length(losses_by_length)).alias(
            "is_chosen"
        ),
    )


def fm_fit_and_score(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    factors: int = FACTORS,
) -> DataFrame:
    """Fit weights from scratch with a full-batch optimiser and score the samples, as a baseline for SGD training."""
    samples = Store(spark, data_dir, store_dir).source(FM_SAMPLES)
    return scoring.predict(samples, baseline.fit(samples, seed, factors), factors).drop(
        "n_entries"
    )


def fm_train_on_triplets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rounds: int = pairs.ROUNDS,
    seed: int = DEFAULT_SEED,
    factors: int = FACTORS,
) -> DataFrame:
    """Train on play counts and predict, for each record, the probability that the user plays the song frequently."""
    ratings = read_ratings(Store(spark, data_dir, store_dir))
    is_positive = F.col("plays") > FREQUENT_PLAYS
    scored = model.predict(
        ratings, *pairs.fit(ratings, is_positive, rounds, seed, factors), factors
    )
    probability = sigmoid(F.col("predicted"))
    return scored.select(
        "triplet_id", is_positive.alias("is_positive"), probability.alias("probability")
    )


def _stored(
    store: Store, factors: int | None = None, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, int]:
    """Return the stored weights and their factor length, resized to ``factors`` if given."""
    weights = store.read(FM_WEIGHTS)
    if factors is not None:
        return training.resize_weights(weights, factors, seed), factors
    first_row = weights.first()
    return weights, len(first_row.weights) if first_row else FACTORS


def _expand_weight_columns(weights: DataFrame, factors: int) -> DataFrame:
    return weights.select("feature_ix", *components(F.col("weights"), factors, "w"))
