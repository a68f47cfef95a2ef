"""Adaptive gradient descent (AdaGrad), run by each task on its own shards.

Steps within a shard are sequential and cannot be vectorised. Shards are independent, so a task vectorises
across them instead, processing one sample from each shard per step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.functions.logistic import MAX_LOSS

# Up to this ratio of one term to the sum of the others, cancellation loses at most 4 of 16 significant digits.
_CANCELLATION_RATIO = 1e4

# Approximate chunk size. Bounds memory, since losses and gradients need several values per entry and factor.
ENTRIES_PER_CHUNK = 2**14

# Maps feature indices to their factor vectors.
WeightLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SgdSettings:
    """SGD hyperparameters. ``shuffle_seed`` shuffles each shard every epoch; None keeps ``sample_id`` order."""

    passes: int = 5
    rate: float = 0.01
    penalty: float = 0.0
    shuffle_seed: int | None = None


class Samples(NamedTuple):
    """Sparse samples: a label and entry count per sample, plus flat arrays of entry values and weight slots."""

    sign: np.ndarray
    size: np.ndarray
    x: np.ndarray
    slot: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        return np.append(0, self.size.cumsum())

    def take(self, indices: np.ndarray) -> Samples:
        sizes = self.size[indices]
        entry_indices = np.arange(sizes.sum()) + (
            self.offsets[indices] - (sizes.cumsum() - sizes)
        ).repeat(sizes)
        return Samples(
            self.sign[indices], sizes, self.x[entry_indices], self.slot[entry_indices]
        )

    def pieces(self) -> Iterator[Samples]:
        """Yield chunks of about ``ENTRIES_PER_CHUNK`` entries without splitting any sample."""
        offsets = self.offsets
        chunk_starts = offsets.searchsorted(
            np.arange(0, offsets[-1], ENTRIES_PER_CHUNK)
        )
        for start, stop in pairwise(np.unique(np.append(chunk_starts, len(self.size)))):
            span = slice(offsets[start], offsets[stop])
            yield Samples(
                self.sign[start:stop],
                self.size[start:stop],
                self.x[span],
                self.slot[span],
            )


def report_schema(factors: int) -> str:
    change_fields = ", ".join(f"change{f} double" for f in range(factors))
    return (
        f"feature_ix bigint, train_excess double, valid_excess double, {change_fields}"
    )


def train_shards(
    shards: pa.ListArray,
    weights_of: WeightLookup,
    settings: SgdSettings,
    round_no: int,
    cuts: Sequence[int] = (),
) -> pa.RecordBatch:
    """Train each shard and report the weight deltas per feature, summed across shards.

    Each shard's entries must be grouped by sample, and ``weights_of`` supplies the initial weights. The ``excess``
    columns sum to the loss at those weights, minus ln 2 per sample. ``cuts`` splits the factors into
    independently trained models; only the first model's loss is reported.
    """
    entries = shards.flatten()
    features, samples = _build_samples(entries)
    starts = samples.offsets[:-1]
    weights = weights_of(features)
    is_train = entries.field("trains").to_numpy(zero_copy_only=False)[starts]
    shard_ids = (
        pc.list_value_length(shards)
        .to_numpy()
        .cumsum()
        .searchsorted(starts, side="right")
    )

    # A slot is a shard-local copy of one feature's weights.
    slot_keys, slots = _dictionary_encode(
        pa.array((shard_ids * len(features)).repeat(samples.size) + samples.slot)
    )
    initial = weights[slot_keys % len(features)]
    local_samples = samples._replace(slot=slots)
    train_data = (
        local_samples
        if is_train.all()
        else local_samples.take(np.flatnonzero(is_train))
    ), shard_ids[is_train]
    trained = np.hstack(
        [
            _train(*train_data, model, settings, round_no)
            for model in np.hsplit(initial, cuts)
        ]
    )

    first_model = np.hsplit(weights, cuts)[0]
    terms = (
        (chunk.x[:, None] * first_model[chunk.slot], chunk.offsets[:-1], chunk.size)
        for chunk in samples.pieces()
    )
    scores = np.concatenate([_scores(*chunk)[0] for chunk in terms])
    excess_loss = np.minimum(
        np.logaddexp(0, -samples.sign * scores), MAX_LOSS
    ) - np.log(2)
    report = {"feature_ix": features}
    for name, mask in (("train_excess", is_train), ("valid_excess", ~is_train)):
        report[name] = np.bincount(
            samples.slot[starts], excess_loss * mask, len(features)
        )
    for f, delta in enumerate((trained - initial).T):
        report[f"change{f}"] = np.bincount(
            slot_keys % len(features), delta, len(features)
        )
    return pa.record_batch(report)


def loss_slopes(
    shards: pa.ListArray, weights_of: WeightLookup, cuts: Sequence[int] = ()
) -> pa.RecordBatch:
    """Report the gradient of the total loss in the ``change`` columns. The ``excess`` columns are left at zero."""
    features, samples = _build_samples(shards.flatten())
    weights = weights_of(features)
    gradient_sums = np.zeros(weights.shape[::-1])
    for chunk in samples.pieces():
        starts, models = chunk.offsets[:-1], np.hsplit(weights[chunk.slot], cuts)
        gradient = np.hstack(
            [
                _gradient(chunk.x, model, starts, chunk.size, chunk.sign)
                for model in models
            ]
        )
        for total, factor_gradient in zip(gradient_sums, gradient.T):
            np.add.at(total, chunk.slot, factor_gradient)
    report = {"feature_ix": features} | dict.fromkeys(
        ("train_excess", "valid_excess"), np.zeros(len(features))
    )
    return pa.record_batch(
        report | {f"change{f}": total for f, total in enumerate(gradient_sums)}
    )


def _build_samples(entries: pa.StructArray) -> tuple[np.ndarray, Samples]:
    """Return the distinct features and the samples, whose slots index into those features."""
    sample_id, x, sign = (
        entries.field(name).to_numpy() for name in ("sample_id", "x", "sign")
    )
    starts = np.flatnonzero(np.append(True, sample_id[1:] != sample_id[:-1]))
    features, slots = _dictionary_encode(entries.field("feature_ix"))
    return features, Samples(sign[starts], np.diff(starts, append=len(x)), x, slots)


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _train(
    samples: Samples,
    shard_ids: np.ndarray,
    initial_weights: np.ndarray,
    settings: SgdSettings,
    round_no: int,
) -> np.ndarray:
    """Return the slot weights after all epochs. Step n of an epoch processes the n-th sample of every shard."""
    step_ids = np.arange(len(shard_ids)) - shard_ids.searchsorted(shard_ids)
    step_order = step_ids.argsort(kind="stable")
    sample_order = np.arange(len(shard_ids))
    weights = initial_weights.copy()
    accumulators = np.ones_like(initial_weights)
    for epoch in range(settings.passes):
        if settings.shuffle_seed is not None:
            draws = np.random.default_rng(
                [settings.shuffle_seed % 2**64, round_no, epoch]
            ).random(len(shard_ids))
            sample_order = np.argsort(shard_ids + draws / 2)
        _run_epoch(
            samples.take(sample_order[step_order]),
            np.bincount(step_ids),
            weights,
            accumulators,
            settings,
        )
    return weights


def _run_epoch(
    samples: Samples,
    samples_per_step: np.ndarray,
    weights: np.ndarray,
    accumulators: np.ndarray,
    settings: SgdSettings,
) -> None:
    """Run one epoch over samples ordered by step, updating ``weights`` and ``accumulators`` in place."""
    offsets = samples.offsets
    for start, stop in pairwise([0, *samples_per_step.cumsum().tolist()]):
        span = slice(offsets[start], offsets[stop])
        sizes = samples.size[start:stop]
        slots = samples.slot[span].astype(np.intp)
        x = samples.x[span]
        current = weights.take(slots, axis=0)
        gradient = _gradient(
            x,
            current,
            offsets[start:stop] - span.start,
            sizes,
            samples.sign[start:stop],
        )
        if settings.penalty:
            gradient += settings.penalty * current
        accumulators[slots] = accumulated = (
            accumulators.take(slots, axis=0) + gradient * gradient
        )
        weights[slots] = current - settings.rate * gradient / np.sqrt(accumulated)


def _gradient(
    x: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    sign: np.ndarray,
) -> np.ndarray:
    """Return, for each entry, the gradient of its sample's loss with respect to the entry's weights."""
    score, other_sums = _scores(x[:, None] * weights, starts, sizes)
    score_gradient = -sign * np.exp(-np.logaddexp(0, sign * score))
    return (score_gradient.repeat(sizes) * x)[:, None] * other_sums


def _scores(
    terms: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sample's score and, for each entry, the sum of the other terms in its sample.

    Subtracting a dominant term from the total causes catastrophic cancellation, so such terms are summed separately.
    """
    other_sums = np.add.reduceat(terms, starts).repeat(sizes, axis=0) - terms
    is_dominant = _CANCELLATION_RATIO * abs(other_sums) < abs(terms)
    if is_dominant.any():
        large = terms * is_dominant
        other_sums = sum(
            np.add.reduceat(part, starts).repeat(sizes, axis=0) - part
            for part in (terms - large, large)
        )
    return (
        np.add.reduceat((terms * other_sums).ravel(), starts * terms.shape[1]) / 2,
        other_sums,
    )
