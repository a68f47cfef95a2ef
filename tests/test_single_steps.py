"""Tests that a single ALS half-step keeps per-task aggregation state bounded."""

import re

from playlens.plans import training
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_valid_vectors,
    read_valid_ratings,
)
from tests.test_als import flatten_vectors


def test_user_aggregation_partitions_scale_with_rating_count(
    spark, awkward_dir, at_scale, monkeypatch
):
    ratings = read_valid_ratings(awkward_dir).values()
    monkeypatch.setattr(
        "playlens.operators.skew.ROWS_PER_HASH_TABLE", len(ratings) // 9
    )
    user_factors = training.als_user_step(spark, awkward_dir)
    (n_partitions,) = re.findall(
        r"hashpartitioning\(user_id.*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(user_factors),
    )
    assert int(n_partitions) >= 9
    expected = brute_force.fit_users(
        ratings, read_valid_vectors(awkward_dir, "song_vectors")
    )
    assert_same_rows(
        [(row[0], *row[2:]) for row in user_factors.collect()],
        flatten_vectors(expected),
    )
