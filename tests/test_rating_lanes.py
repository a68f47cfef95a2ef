"""Tests that extra rating blocks add no song factor replication and yield the same model. All ratings are synthetic."""

import numpy as np
import pytest

from playlens.operators import als, rating_blocks
from playlens.operators.rating_blocks import RatingBlocks, RegressionConfig
from playlens.operators.rating_matrix import IndexedRatings
from tests import brute_force
from tests.support import assert_same_rows, get_shuffle_write_bytes
from tests.test_als import flatten_vectors
from tests.test_rating_blocks import make_skewed_ratings

N_RATINGS = 60_000


def make_long_tail_ratings(spark):
    song_expr = "concat(md5(string(int(pow(2000, pmod(hash(id), 100000) / 1e5)))), '|||Track') AS song"
    columns = (
        "id AS triplet_id",
        "concat('fan', id DIV 8) AS user_id",
        song_expr,
        "1 + pmod(hash(id, 1), 9) AS plays",
    )
    return spark.range(N_RATINGS).selectExpr(*columns)


def test_shuffle_bytes_per_iteration_do_not_grow_with_block_count(spark, monkeypatch):
    indexed_ratings = IndexedRatings.of(make_long_tail_ratings(spark))

    def measure_shuffle_bytes(n_blocks):
        monkeypatch.setattr(rating_blocks, "RATINGS_PER_BLOCK", N_RATINGS // n_blocks)
        with RatingBlocks(indexed_ratings, RegressionConfig(5, 1.0)) as blocks:
            song_factors = blocks.start(
                als.random_initializer(1)(indexed_ratings.songs, 5)
            )
            bytes_before = get_shuffle_write_bytes(spark)
            blocks.run_round(song_factors)
            return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(24) < 1.1 * measure_shuffle_bytes(4)


@pytest.mark.parametrize(
    ("limit", "value"), [("BYTES_PER_LANE", 4000), ("BLOCKS_PER_LANE", 1)]
)
def test_oversized_block_groups_are_split_without_changing_model(
    spark, at_scale, monkeypatch, limit, value
):
    monkeypatch.setattr(rating_blocks, limit, value)
    ratings = [row[1:] for row in make_skewed_ratings(spark).collect()]
    indexed_ratings = IndexedRatings.of(make_skewed_ratings(spark))
    with RatingBlocks(indexed_ratings, RegressionConfig(5, 1.0)) as blocks:
        song_factors = blocks.run_round(
            blocks.start(als.varied_start(indexed_ratings.songs, 5))
        )
        assert song_factors.blocks.count() == 4
        model_rows = indexed_ratings.named(blocks.table(song_factors)).collect()
    assert_same_rows(
        flatten_vectors(model_rows),
        flatten_vectors(
            brute_force.als(ratings, brute_force.make_initial_factors(ratings), 1)[1]
        ),
    )


def test_training_preserves_play_counts_of_any_magnitude_and_sign(spark, at_scale):
    ratings = [
        (f"fan{n}", f"song{n}", plays)
        for n, plays in enumerate([-(2**31), -1, 0, 2**31 - 1, 2**40 + 1])
    ]
    ratings_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(ratings)],
        ["triplet_id", "user_id", "song", "plays"],
    )
    user_factors = als.train(
        ratings_df, als.constant_initializer(1.0), als.AlsSettings(rank=1, rounds=1)
    ).users
    assert np.array_equal(
        [row.vectors for row in sorted(user_factors.collect())],
        [[plays / 2] for *_, plays in ratings],
    )
