"""Tests and helpers for the rank-10 model indexed by integer IDs."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from playlens import schemas
from playlens.operators.ids import KeyDictionary

MODEL_SCHEMA = schemas.INDEXED_MODEL.schema


def split_user_and_song_factors(model_rows):
    factors_by_type = {"user": {}, "song": {}}
    for entity_type, entity_id, _, vector in model_rows:
        factors_by_type[entity_type][entity_id] = np.array(vector)
    return factors_by_type["user"], factors_by_type["song"]


def compute_error_threshold(ratings):
    """Return the MSE threshold: one fifth of the mean squared play count.

    If duplicate (user, song) pairs with different counts make that unreachable, return the irreducible MSE plus 1%.
    """
    plays_by_pair = defaultdict(list)
    for user, song, plays in ratings:
        plays_by_pair[user, song].append(plays)
    irreducible_mse = sum(
        np.var(counts) * len(counts) for counts in plays_by_pair.values()
    ) / len(ratings)
    target_mse = np.mean([plays**2 for _, _, plays in ratings]) / 5
    return target_mse if irreducible_mse < target_mse else 1.01 * irreducible_mse


def test_id_type_overflow_fails_job(spark):
    with pytest.raises(Exception, match="more distinct values of id than tinyint"):
        KeyDictionary(spark.range(129), "id", id_type="tinyint").table.collect()
