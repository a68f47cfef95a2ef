"""Row-by-row Python reference implementations of the models and rules, used to verify the Spark code."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import timedelta
from itertools import combinations

import numpy as np

Rating = tuple[str, str, int]
Vectors = Mapping[object, np.ndarray]


def parse_csv_record(line: str) -> tuple | None:
    """Return the first three fields of a CSV line, or None if it is malformed."""
    fields, rest = [], line + ","
    for _ in range(3):
        if rest.startswith('"'):
            pos = 1
            while pos < len(rest) and (rest[pos] != '"' or rest[pos + 1] == '"'):
                pos += 2 if rest[pos] == '"' else 1
            field = rest[1:pos].replace('""', '"')
            delimiter = rest[pos + 1 : pos + 2]
            rest = rest[pos + 2 :]
        else:
            field, delimiter, rest = rest.partition(",")
        if delimiter != ",":
            return None
        fields.append(field)
    return tuple(fields)


def make_initial_factors(ratings: Iterable[Rating], rank: int = 5) -> Vectors:
    songs = sorted({song for _, song, _ in ratings})
    return {
        song: 0.5 + 0.25 * np.sin(np.arange(1, rank + 1) * index)
        for index, song in enumerate(songs)
    }


def fit_users(
    ratings: Iterable[Rating],
    songs: Vectors,
    penalty: float = 1.0,
    per_rating: bool = False,
) -> Vectors:
    ratings_by_user = defaultdict(list)
    for user, song, plays in ratings:
        if song in songs:
            ratings_by_user[user].append((songs[song], plays))
    user_factors = {}
    for user, rows in ratings_by_user.items():
        features, plays = map(np.array, zip(*rows, strict=True))
        ridge = penalty * (len(rows) if per_rating else 1) * np.eye(features.shape[1])
        user_factors[user] = np.linalg.solve(
            features.T @ features + ridge, features.T @ plays
        )
    return user_factors


def fit_songs(
    ratings: Iterable[Rating],
    users: Vectors,
    penalty: float = 1.0,
    per_rating: bool = False,
) -> Vectors:
    return fit_users(
        [(song, user, plays) for user, song, plays in ratings],
        users,
        penalty,
        per_rating,
    )


def als(
    ratings: Iterable[Rating], songs: Vectors, rounds: int = 3, **penalty: object
) -> tuple[Vectors, Vectors]:
    for _ in range(rounds):
        users = fit_users(ratings, songs, **penalty)
        songs = fit_songs(ratings, users, **penalty)
    return users, songs


def squared_error(ratings: Iterable[Rating], users: Vectors, songs: Vectors) -> float:
    return math.fsum(
        (plays - users[user] @ songs[song]) ** 2 for user, song, plays in ratings
    )


def fm_entries(sample: dict, weights: Vectors) -> list[tuple[int, float]]:
    pairs = ((entry["feature_ix"], entry["x"]) for entry in sample["features"])
    return [
        (feature, x)
        for feature, x in pairs
        if feature in weights and x and math.isfinite(x)
    ]


def fm_score(sample: dict, weights: Vectors) -> float:
    return sum(
        x * z * weights[i] @ weights[j]
        for (i, x), (j, z) in combinations(fm_entries(sample, weights), 2)
    )


def fm_sign(sample: dict) -> int:
    return 1 if sample["y"] == 1 else -1


def fm_loss(samples: list[dict], weights: Vectors, max_loss: float = math.inf) -> float:
    losses = (
        min(np.logaddexp(0, -fm_sign(sample) * fm_score(sample, weights)), max_loss)
        for sample in samples
    )
    return math.fsum(losses) / len(samples)


def fm_round(
    shards: list[list[dict]],
    initial_weights: Vectors,
    passes: int = 5,
    penalty: float = 0.0,
) -> Vectors:
    """Run AdaGrad on each shard independently and return the averaged weights."""
    shard_weights = []
    for shard in shards:
        weights, accumulators = dict(initial_weights), defaultdict(lambda: 1.0)
        for sample in shard * passes:
            entries, sign = fm_entries(sample, weights), fm_sign(sample)
            loss_derivative = -sign * math.exp(
                -np.logaddexp(0, sign * fm_score(sample, weights))
            )
            gradients = {
                i: loss_derivative
                * x
                * sum(z * weights[j] for j, z in entries if j != i)
                + penalty * weights[i]
                for i, x in entries
            }
            for i, gradient in gradients.items():
                accumulators[i] = accumulators[i] + gradient**2
                weights[i] = weights[i] - 0.01 * gradient / np.sqrt(accumulators[i])
        shard_weights.append(weights)
    return {
        feature: np.mean([weights[feature] for weights in shard_weights], axis=0)
        for feature in initial_weights
    }


def get_accepted_msg_seqs(
    requests: Iterable[tuple], forget_after: timedelta = timedelta.max
) -> list[int]:
    """Return the ``msg_seq`` of each (msg_seq, requester, sent_epoch, arrived_at) request that is not late."""
    state, accepted_seqs = {}, []
    for msg_seq, requester, sent_epoch, arrived_at in sorted(requests):
        latest_epoch, last_seen = state.get(requester, (sent_epoch, arrived_at))
        if arrived_at - last_seen > forget_after or sent_epoch >= latest_epoch:
            latest_epoch = sent_epoch
            accepted_seqs.append(msg_seq)
        state[requester] = latest_epoch, arrived_at
    return accepted_seqs
