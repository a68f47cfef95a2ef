"""Tests for the user-song factorization machine on large rating datasets."""

from pyspark.sql import functions as F

from playlens.operators.fm import pairs
from tests.support import assert_same_rows, executed_plans
from tests.test_als import flatten_vectors
from tests.test_rating_blocks import make_skewed_ratings


def test_fit_at_scale_produces_same_vectors_without_broadcast(
    spark, request, monkeypatch
):
    def fit_vectors():
        return [
            flatten_vectors(factors_df.collect())
            for factors_df in pairs.fit(
                make_skewed_ratings(spark), F.col("plays") > 5, 2, factors=2
            )
        ]

    expected = fit_vectors()
    request.getfixturevalue("at_scale")
    monkeypatch.setattr("playlens.operators.skew.BROADCAST_BYTES", 2**20)
    monkeypatch.setattr("playlens.operators.rating_matrix.FEW_RATINGS", 100)
    with executed_plans(spark) as plans:
        for actual_vectors, expected_vectors in zip(
            fit_vectors(), expected, strict=True
        ):
            assert_same_rows(actual_vectors, expected_vectors)
    assert not any("BroadcastExchange" in plan for plan in plans)
