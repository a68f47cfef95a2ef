"""Model selection: choose the number of factors by validation loss.

The candidates' weights are concatenated in one table, so the samples are sharded once and each round is a single
job, regardless of how many models are compared.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.logistic import log_loss
from playlens.operators.fm import baseline, scoring, training
from playlens.operators.fm.descent import SgdSettings
from playlens.operators.fm.training import Losses
from playlens.session import materialize_as_parquet

# Warm-start with full-batch steps, since shard averaging barely moves rare features from their small initial weights.
INIT_STEPS = 15


def train_candidates(
    samples: DataFrame,
    lengths: Sequence[int],
    rounds: int,
    settings: SgdSettings,
    seed: int,
) -> dict[int, DataFrame]:
    """Train one model per factor length and return their weights. Negative feature indices are excluded."""
    lengths = sorted(set(lengths))
    if not lengths or lengths[0] < 1:
        raise ValueError("give at least one factor length, and only positive ones")
    *offsets, width = accumulate(lengths, initial=0)
    initial_weights = baseline.fit(samples, seed, width, INIT_STEPS, offsets[1:])
    shard = training.random_shards(samples.count(), seed)
    with training.ShardedTrainer(
        samples, initial_weights, shard, settings, factors=width, cuts=offsets[1:]
    ) as trainer:
        for _ in range(rounds):
            trainer.run_round()
        trained = trainer.weights()
    return {
        n: trained.withColumn("weights", F.slice("weights", offset + 1, n))
        for n, offset in zip(lengths, offsets)
    }


def scores(
    samples: DataFrame, models: Mapping[int, DataFrame], is_validation: Column
) -> DataFrame:
    """Return :func:`scoring.scores` for every model and sample, with ``factor_length`` and ``is_validation``."""
    scored = (
        scoring.scores(samples, models[n], n).withColumn("factor_length", F.lit(n))
        for n in models
    )
    return materialize_as_parquet(
        reduce(DataFrame.union, scored).withColumn("is_validation", is_validation)
    )


def losses(scored: DataFrame) -> dict[int, Losses]:
    """Compute each model's mean training and validation loss from the output of :func:`scores`."""
    loss = log_loss(F.col("sign"), F.col("score"))
    is_validation = F.col("is_validation")
    means = scored.groupBy("factor_length").agg(
        F.avg(F.when(~is_validation, loss)), F.avg(F.when(is_validation, loss))
    )
    return {
        length: Losses(*mean_losses) for length, *mean_losses in sorted(means.collect())
    }


def select_best_length(losses_by_length: Mapping[int, Losses]) -> int | None:
    """Return the length with the lowest validation loss, choosing the shortest on ties or without validation data."""
    return min(
        losses_by_length,
        key=lambda length: (losses_by_length[length].valid or 0.0, length),
        default=None,
    )
