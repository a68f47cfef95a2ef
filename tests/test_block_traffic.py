"""Tests that shuffle volume stays low when training on songs shared by many users. All ratings are synthetic."""

import pytest

from playlens.operators import als
from playlens.operators.rating_blocks import RatingBlocks, RegressionConfig
from playlens.operators.rating_matrix import IndexedRatings
from playlens.plans import training
from tests import brute_force
from tests.support import assert_same_rows, get_shuffle_write_bytes, write_tables
from tests.test_als import flatten_vectors
from tests.test_rating_blocks import make_skewed_ratings

N_USERS = 10_000


def make_popular_song_ratings(spark):
    columns = (
        f"concat('fan', id % {N_USERS}) AS user_id",
        "concat('hit', pmod(hash(id), 20)) AS song",
    )
    return spark.range(4 * N_USERS).selectExpr(
        "id AS triplet_id", *columns, "1 + pmod(hash(id, 1), 99) AS plays"
    )


def test_round_shuffles_partial_sums_instead_of_user_vectors_for_popular_songs(spark):
    indexed_ratings = IndexedRatings.of(make_popular_song_ratings(spark))
    with RatingBlocks(indexed_ratings, RegressionConfig(10, 1.0)) as blocks:
        song_factors = blocks.start(
            als.random_initializer(1)(indexed_ratings.songs, 10)
        )
        bytes_before = get_shuffle_write_bytes(spark)
        blocks.run_round(song_factors)
        assert 0 < get_shuffle_write_bytes(spark) - bytes_before < N_USERS * 10 * 8 / 4


def test_combining_partial_sums_and_individual_ratings_matches_reference(
    spark, at_scale
):
    ratings = [row[1:] for row in make_skewed_ratings(spark, 1500).collect()]
    model = als.train(
        make_skewed_ratings(spark, 1500), als.varied_start, als.AlsSettings(rounds=2)
    )
    for factors_df, expected in zip(
        model,
        brute_force.als(ratings, brute_force.make_initial_factors(ratings), 2),
        strict=True,
    ):
        assert_same_rows(
            flatten_vectors(factors_df.collect()), flatten_vectors(expected)
        )


@pytest.mark.parametrize(
    "job", ["als_warm_start", "als_varied_start", "als_holdout_predictions"]
)
def test_three_rounds_on_popular_songs_shuffle_under_two_vectors_per_rating(
    spark, tmp_path, monkeypatch, job
):
    records = [
        (*row[:3], str(row.plays)) for row in make_popular_song_ratings(spark).collect()
    ]
    stored_factors = [
        (f"hit{song}", [1 / (1 + (song + j) % 7) for j in range(5)])
        for song in range(20)
    ]
    data_dir = write_tables(
        tmp_path / "data", triplets=records, song_vectors=stored_factors
    )
    monkeypatch.setattr("playlens.operators.rating_matrix.FEW_RATINGS", 100)
    bytes_before = get_shuffle_write_bytes(spark)
    assert getattr(training, job)(spark, data_dir).collect()
    assert get_shuffle_write_bytes(spark) - bytes_before < len(records) * 2 * 5 * 8
