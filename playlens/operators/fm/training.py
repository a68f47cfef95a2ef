"""Parallel SGD with parameter averaging: each round trains all shards from the current weights and averages them."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import chance
from playlens.functions.logistic import signed_label
from playlens.operators.fm import FACTORS, scoring
from playlens.operators.fm.descent import SgdSettings, train_shards
from playlens.operators.fm.weights import WeightStore

logger = logging.getLogger(__name__)

ROUNDS = 50
SAMPLES_PER_SHARD = 250
INIT_SCALE = 0.1


class Losses(NamedTuple):
    """Mean training and validation log-loss; None for a split with no samples."""

    train: float | None
    valid: float | None


def shards_by_id(width: int) -> Column:
    """Assign each range of ``width`` consecutive sample ids to a shard, so that training is reproducible."""
    return F.expr(f"sample_id div {width} - int(sample_id % {width} < 0)")


def random_shards(
    n_samples: int, seed: int, shard_size: int = SAMPLES_PER_SHARD
) -> Column:
    """Randomly assign samples to shards of about ``shard_size`` samples each."""
    return chance.random_index(
        max(math.ceil(n_samples / shard_size), 1), F.xxhash64("sample_id"), seed
    )


def random_weights(factors: int, seed: int) -> Column:
    """Generate small random initial weights for each ``feature_ix``."""
    return chance.random_vector(F.col("feature_ix"), factors, INIT_SCALE, seed)


def resize_weights(weights: DataFrame, factors: int, seed: int) -> DataFrame:
    """Resize weight vectors to length ``factors`` by truncating or padding with small random values."""
    return weights.withColumn(
        "weights",
        F.slice(F.concat("weights", random_weights(factors, seed)), 1, factors),
    )


class ShardedTrainer:
    """Trainer that caches the sharded samples between rounds. Use as a context manager.

    ``shard`` and ``trains`` are expressions over the samples. Samples where ``trains`` is false are used only for
    validation. ``cuts`` splits the factors into several models that share each pass over the samples.
    """

    def __init__(
        self,
        samples: DataFrame,
        weights: DataFrame,
        shard: Column,
        settings: SgdSettings = SgdSettings(),
        trains: Column | None = None,
        factors: int = FACTORS,
        cuts: Sequence[int] = (),
    ) -> None:
        sharded = samples.withColumns(
            {
                "shard": shard,
                "trains": F.lit(True) if trains is None else trains,
                "sign": signed_label(F.col("y")),
            }
        )
        self.n_train, self.n_valid, self._n_shards, n_entries = sharded.agg(
            F.count_if("trains"),
            F.count_if(~F.col("trains")),
            F.count_distinct(F.when(F.col("trains"), F.col("shard"))),
            F.sum(F.size("features")),
        ).first()
        entries = scoring.entries(sharded, "shard", "sample_id", "sign", "trains")
        self._weights = WeightStore.beside(
            entries, n_entries or 0, self._n_shards, weights, factors
        )
        self._settings = settings
        self._cuts = cuts
        self._round_no = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._weights.__exit__(*exc_info)

    def run_round(self) -> Losses:
        """Train for one round and return the pre-update losses, which are computed in the same pass."""
        self._round_no += 1
        return self._run(self._settings)

    def losses(self) -> Losses:
        return self._run(replace(self._settings, passes=0))

    def weights(self) -> DataFrame:
        """Return the current ``feature_ix, weights`` table."""
        return self._weights.table()

    def _run(self, settings: SgdSettings) -> Losses:
        descent_fn = partial(
            train_shards, settings=settings, round_no=self._round_no, cuts=self._cuts
        )
        n_shards = max(self._n_shards, 1)
        excess = self._weights.update(
            descent_fn,
            lambda old, deltas: [w + d / n_shards for w, d in zip(old, deltas)],
        )
        counts = self.n_train, self.n_valid
        return Losses(
            *(
                math.log(2) + total / count if count else None
                for total, count in zip(excess, counts)
            )
        )


def train(
    samples: DataFrame,
    weights: DataFrame,
    shard: Column,
    rounds: int,
    settings: SgdSettings,
    factors: int = FACTORS,
) -> DataFrame:
    """Train on all samples for ``rounds`` rounds and return the weights."""
    with ShardedTrainer(samples, weights, shard, settings, factors=factors) as trainer:
        for _ in range(rounds):
            trainer.run_round()
        return trainer.weights()


def train_with_loss_history(trainer: ShardedTrainer, rounds: int) -> list[Losses]:
    """Train for ``rounds`` rounds, logging and returning the initial losses and those after each round."""
    loss_history, elapsed = [], 0.0
    for round_no in range(rounds + 1):
        start_time = time.perf_counter()
        loss_history.append(
            trainer.run_round() if round_no < rounds else trainer.losses()
        )
        logger.info(
            "round %d took %.2f s: training loss %s, validation loss %s",
            round_no,
            elapsed,
            *loss_history[-1],
        )
        elapsed = time.perf_counter() - start_time
    return loss_history
