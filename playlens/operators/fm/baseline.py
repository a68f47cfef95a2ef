"""A factorization machine trained from scratch with full-batch Adam, as a baseline for sharded training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import chance
from playlens.functions.logistic import signed_label
from playlens.operators.fm import FACTORS, scoring, training
from playlens.operators.fm.descent import loss_slopes
from playlens.operators.fm.weights import WeightStore
from playlens.session import materialize

STEPS = 30
STEP_SIZE = 0.05

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


def fit(
    samples: DataFrame,
    seed: int = chance.DEFAULT_SEED,
    factors: int = FACTORS,
    steps: int | None = None,
    cuts: Sequence[int] = (),
) -> DataFrame:
    """Fit the model and return ``feature_ix, weights`` for every sample feature with a non-negative index.

    Adam adapts the learning rate per weight, so rare features learn as fast as common ones. ``steps`` defaults
    to ``STEPS``. ``cuts`` lists the indices at which the factors are split into independently trained models.
    """
    n_samples, n_entries = samples.agg(F.count("*"), F.sum(F.size("features"))).first()
    sharded = samples.withColumns(
        {
            "shard": training.random_shards(n_samples, seed),
            "sign": signed_label(F.col("y")),
        }
    )
    entries = scoring.entries(sharded, "shard", "sample_id", "sign").filter(
        "feature_ix >= 0"
    )
    with_moments = F.concat(
        training.random_weights(factors, seed), F.array_repeat(F.lit(0.0), 2 * factors)
    )
    initial_state = materialize(
        entries.select("feature_ix").distinct().withColumn("weights", with_moments)
    )
    n_shards = math.ceil(n_samples / training.SAMPLES_PER_SHARD)
    with WeightStore.beside(
        entries, n_entries or 0, n_shards, initial_state, factors
    ) as store:
        for step in range(1, (steps or STEPS) + 1):
            store.update(partial(loss_slopes, cuts=cuts), partial(_adam, step=step))
        return store.table().withColumn("weights", F.slice("weights", 1, factors))


def _adam(state: Sequence, slopes: Sequence, step: int) -> list:
    """Apply one Adam update. ``state`` holds the factors, then the first and second moments of their gradients."""
    factors = len(slopes)
    moment1 = [
        _MEAN_DECAY * m + (1 - _MEAN_DECAY) * grad
        for m, grad in zip(state[factors:], slopes)
    ]
    moment2 = [
        _SQUARE_DECAY * v + (1 - _SQUARE_DECAY) * grad**2
        for v, grad in zip(state[2 * factors :], slopes)
    ]
    learning_rate = (
        STEP_SIZE * math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
    )
    new_weights = [
        w - learning_rate * m / (v**0.5 + _EPSILON)
        for w, m, v in zip(state, moment1, moment2)
    ]
    return [*new_weights, *moment1, *moment2]
