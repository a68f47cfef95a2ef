"""Tests that shuffle volume stays low when a long tail of songs spans many blocks. All ratings are synthetic."""

import math

import pytest

from playlens.plans import training
from tests.support import get_shuffle_write_bytes, write_tables
from tests.test_rating_lanes import N_RATINGS, make_long_tail_ratings

JOBS = [
    "als_warm_start",
    "als_varied_start",
    "als_holdout_predictions",
]


@pytest.mark.parametrize("job", JOBS)
def test_three_iterations_over_many_blocks_shuffle_under_100_bytes_per_rating(
    spark, tmp_path, monkeypatch, job
):
    records = [
        (*row[:3], str(row.plays)) for row in make_long_tail_ratings(spark).collect()
    ]
    songs = sorted({song for _, _, song, _ in records})
    song_vectors = [
        (song, [math.sin(n + j) for j in range(5)]) for n, song in enumerate(songs)
    ]
    data_dir = write_tables(
        tmp_path / "data", triplets=records, song_vectors=song_vectors
    )
    monkeypatch.setattr("playlens.operators.rating_matrix.FEW_RATINGS", 100)
    monkeypatch.setattr(
        "playlens.operators.rating_blocks.RATINGS_PER_BLOCK", N_RATINGS // 24
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert getattr(training, job)(spark, data_dir).collect()
    assert get_shuffle_write_bytes(spark) - bytes_before < 100 * N_RATINGS
