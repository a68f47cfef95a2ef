"""Tests for blocked ALS training: exact results, minimal shuffling and file cleanup. All ratings are synthetic."""

import time
from pathlib import Path

import numpy as np
import pytest

from playlens.operators import als
from playlens.operators.rating_blocks import RatingBlocks, RegressionConfig
from playlens.operators.rating_matrix import IndexedRatings
from tests import brute_force
from tests.support import assert_same_rows, executed_plans, simulate_executor_loss
from tests.test_als import flatten_vectors


def make_skewed_ratings(spark, count=900):
    user_expr = "if(id % 4 = 0, 'radio', concat('fan', pmod(hash(id), 70))) AS user_id"
    song_expr = "if(id % 3 = 0, 'hit', concat('söng', pmod(hash(id, 1), 50))) AS song"
    return spark.range(count).selectExpr(
        "id AS triplet_id", user_expr, song_expr, "1 + id % 11 AS plays"
    )


@pytest.mark.parametrize("count", [2, 900])
def test_blocked_training_reports_exact_objective_with_hot_keys_or_empty_blocks(
    spark, at_scale, count
):
    ratings = [row[1:] for row in make_skewed_ratings(spark, count).collect()]
    user_factors, song_factors = brute_force.als(
        ratings, brute_force.make_initial_factors(ratings), 2
    )
    squared_error = brute_force.squared_error(ratings, user_factors, song_factors)
    objective = squared_error + sum(
        vector @ vector for vector in [*user_factors.values(), *song_factors.values()]
    )
    settings = als.AlsSettings(rounds=2)
    model_df, history = als.train_until_converged(
        make_skewed_ratings(spark, count), als.varied_start, settings, 1.0
    )
    assert_same_rows(flatten_vectors(model_df.collect()), flatten_vectors(song_factors))
    assert history[-1] == pytest.approx(
        (2, objective, squared_error / count), rel=1e-10
    )


def test_additional_iteration_does_not_shuffle_ratings_or_sums(spark, at_scale):
    def count_shuffles(rounds):
        with executed_plans(spark) as plans:
            als.train_songs(
                make_skewed_ratings(spark),
                als.random_initializer(1),
                als.AlsSettings(rank=10, rounds=rounds),
            )
        exchanges = [
            node
            for plan in plans
            for node in plan.split("\n\n")
            if ") Exchange\n" in node
        ]
        return sum("sum#" in node or "s0#" in node for node in exchanges)

    assert count_shuffles(2) == count_shuffles(1)


def test_iterations_clean_up_files_and_tolerate_executor_loss(spark, at_scale):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    indexed_ratings = IndexedRatings.of(make_skewed_ratings(spark))
    with RatingBlocks(indexed_ratings, RegressionConfig(2, 1.0)) as blocks:
        initial_factors = blocks.start(
            als.random_initializer(1)(indexed_ratings.songs, 2)
        )
        files_before = list_shuffle_files()
        factor_files = [
            Path(uri.removeprefix("file:"))
            for uri in initial_factors.blocks.inputFiles()
        ]
        assert factor_files and all(path.exists() for path in factor_files)
        song_factors = blocks.run_round(initial_factors)
        deadline = time.monotonic() + 10
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert list_shuffle_files() <= files_before and not any(
            path.exists() for path in factor_files
        )
        simulate_executor_loss(spark)
        model_df = blocks.table(blocks.run_round(song_factors))
    assert (
        np.isfinite([row.vectors for row in model_df.collect()]).sum()
        == 2 * indexed_ratings.n_songs
    )
