"""Tests for alternating least squares (ALS) against a NumPy reference implementation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens import schemas
from playlens.operators import als
from playlens.operators.als import AlsSettings
from playlens.operators.ridge import fit_ridge_per_key
from playlens.plans import recommending, training
from playlens.plans.inputs import create_live_model, read_ratings
from playlens.sources.store import Store
from tests import brute_force
from tests.awkward import HOT_SONG
from tests.support import (
    assert_same_rows,
    is_within_sampling_error,
    read_play_counts,
    read_valid_vectors,
    read_stored_rows,
    read_valid_ratings,
)


def flatten_vectors(vectors, *prefix):
    return [
        (*prefix, key, *map(float, vector)) for key, vector in dict(vectors).items()
    ]


@pytest.fixture(params=["in columns", "in batches"])
def either_solver(request, monkeypatch):
    if request.param == "in batches":
        monkeypatch.setattr("playlens.operators.ridge.MAX_COLUMN_RANK", 0)


def test_ridge_solves_weighted_regressions_per_key(spark, either_solver):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 6, 40)
    values = rng.uniform(0.1, 2, (40, 5))
    samples_df = spark.createDataFrame(
        flatten_vectors(enumerate(values)),
        "id long, a double, b double, c double, y double, w double",
    )
    keyed_df = samples_df.join(
        spark.createDataFrame(list(enumerate(keys.tolist())), "id long, key long"), "id"
    )
    fitted = fit_ridge_per_key(
        keyed_df, "key", ["a", "b", "c"], "y", 0.3, weight="w", totals={"total": "y"}
    ).collect()
    assert len(fitted) == 6
    for row in fitted:
        features, target, weight = np.split(values[keys == row.key], [3, 4], axis=1)
        rhs = features.T @ (weight * target).ravel()
        expected = np.linalg.solve(
            features.T @ (weight * features) + 0.3 * np.eye(3), rhs
        )
        assert row.vectors == pytest.approx(expected, abs=1e-12)
        assert (row.n_rows, row.explained, row.total) == pytest.approx(
            (len(target), expected @ rhs, target.sum())
        )


def test_ridge_stays_finite_when_large_values_dominate_regularization(
    spark, either_solver
):
    samples_df = spark.createDataFrame(
        [(1, 3e9, 1e9, 2e9)], "key long, a double, b double, y double"
    )
    coefficients = (
        fit_ridge_per_key(samples_df, "key", ["a", "b"], "y", 1.0).first().vectors
    )
    assert np.dot(coefficients, [3e9, 1e9]) == pytest.approx(2e9)


@pytest.mark.parametrize("wrong", [{"rank": 0}, {"rounds": 0}, {"penalty": 0.0}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        AlsSettings(**wrong)


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_user_and_song_steps_fit_against_stored_factors(spark, data_dir):
    ratings = read_valid_ratings(data_dir).values()
    songs = read_valid_vectors(data_dir, "song_vectors")
    users = read_valid_vectors(data_dir, "user_vectors")
    user_step = training.als_user_step(spark, data_dir).collect()
    song_step = training.als_song_step(spark, data_dir).collect()
    assert_same_rows(
        [(row[0], *row[2:]) for row in user_step],
        flatten_vectors(brute_force.fit_users(ratings, songs)),
    )
    assert_same_rows(
        [(row[0], *row[2:]) for row in song_step],
        flatten_vectors(brute_force.fit_songs(ratings, users)),
    )
    assert sum(row.n_triplets for row in user_step) == sum(
        song in songs for _, song, _ in ratings
    )
    assert sum(row.n_triplets for row in song_step) == sum(
        user in users for user, _, _ in ratings
    )


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_varied_start_trains_and_stores_user_and_song_factors(
    spark, data_dir, store_dir
):
    ratings = read_valid_ratings(data_dir).values()
    users, songs = brute_force.als(ratings, brute_force.make_initial_factors(ratings))
    factors_df = training.als_varied_start(spark, data_dir, store_dir)
    assert_same_rows(
        factors_df.collect(),
        flatten_vectors(users, "user") + flatten_vectors(songs, "song"),
    )
    assert_same_rows(
        flatten_vectors(read_stored_rows(spark, store_dir, schemas.USER_VECTORS)),
        flatten_vectors(users),
    )
    assert_same_rows(
        flatten_vectors(read_stored_rows(spark, store_dir, schemas.SONG_VECTORS)),
        flatten_vectors(songs),
    )


def test_training_with_salted_shuffles_matches_reference(spark, awkward_dir, at_scale):
    ratings = read_valid_ratings(awkward_dir).values()
    settings = AlsSettings(3, 2, 0.5, penalty_per_rating=True)
    users, songs = brute_force.als(
        ratings,
        brute_force.make_initial_factors(ratings, 3),
        2,
        penalty=0.5,
        per_rating=True,
    )
    model = als.train(
        read_ratings(Store(spark, awkward_dir)), als.varied_start, settings
    )
    assert_same_rows(flatten_vectors(model.users.collect()), flatten_vectors(users))
    assert_same_rows(flatten_vectors(model.songs.collect()), flatten_vectors(songs))


def test_hash_collisions_do_not_merge_songs(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        "playlens.operators.rating_matrix.song_hash", lambda: F.xxhash64("song") % 100
    )
    ratings = read_valid_ratings(awkward_dir).values()
    factors_df = als.train_songs(
        read_ratings(Store(spark, awkward_dir)),
        als.varied_start,
        AlsSettings(rank=2, rounds=1),
    )
    assert_same_rows(
        flatten_vectors(factors_df.collect()),
        flatten_vectors(
            brute_force.als(ratings, brute_force.make_initial_factors(ratings, 2), 1)[1]
        ),
    )


def test_downstream_jobs_use_all_factors_of_non_default_rank_model(
    spark, awkward_dir, store_dir
):
    valid_ratings = read_valid_ratings(awkward_dir)
    users, songs = brute_force.als(
        valid_ratings.values(),
        brute_force.make_initial_factors(valid_ratings.values(), 7),
        rounds=1,
    )
    training.als_varied_start(
        spark, awkward_dir, store_dir, settings=AlsSettings(rank=7, rounds=1)
    )
    expected = [
        (key, user, song, plays, float(users[user] @ songs[song]))
        for key, (user, song, plays) in valid_ratings.items()
    ]
    assert_same_rows(
        training.predict_play_counts(spark, awkward_dir, store_dir).collect(), expected
    )
    response = (
        create_live_model(Store(spark, awkward_dir, store_dir))
        .answers(spark.sql(f"SELECT '{HOT_SONG}' AS song"))
        .first()
    )
    expected_distances = sorted(
        np.linalg.norm(vector - songs[HOT_SONG]) for vector in songs.values()
    )[:20]
    assert [
        np.linalg.norm(songs[song] - songs[HOT_SONG]) for song in response.songs
    ] == pytest.approx(expected_distances)
    first_row = recommending.rank_catalog_by_distance(
        spark, awkward_dir, store_dir, song=HOT_SONG
    ).first()
    assert first_row[3:] == pytest.approx(songs[first_row.song])


def test_rejects_stale_user_factors(spark, tiny_dir, store_dir):
    training.train_song_model(
        spark, tiny_dir, store_dir, settings=AlsSettings(rounds=1)
    )
    for job in (
        training.predict_play_counts,
        training.als_song_step,
        recommending.recommend_songs_per_user,
    ):
        with pytest.raises(ValueError, match="do not belong to the song model"):
            job(spark, tiny_dir, store_dir)


def test_warm_start_resumes_from_stored_model(spark, awkward_dir, store_dir):
    ratings = read_valid_ratings(awkward_dir).values()
    stored_factors = read_valid_vectors(awkward_dir, "song_vectors")
    _, songs = brute_force.als(
        ratings,
        {song: stored_factors.get(song, np.full(5, 0.5)) for _, song, _ in ratings},
    )
    factors_df = training.als_warm_start(spark, awkward_dir, store_dir)
    assert_same_rows(
        factors_df.collect(),
        [
            (song, song in stored_factors, *vector)
            for song, *vector in flatten_vectors(songs)
        ],
    )
    assert_same_rows(
        flatten_vectors(read_stored_rows(spark, store_dir, schemas.SONG_VECTORS)),
        flatten_vectors(songs),
    )


def test_training_stops_when_objective_converges(spark, tiny_dir, store_dir):
    ratings = read_valid_ratings(tiny_dir).values()
    songs, expected = brute_force.make_initial_factors(ratings), []
    while len(expected) < 2 or (
        expected[-1][1] < 0.98 * expected[-2][1] and len(expected) < 20
    ):
        users, songs = brute_force.als(ratings, songs, rounds=1)
        error = brute_force.squared_error(ratings, users, songs)
        l2_penalty = sum(
            vector @ vector for vector in [*users.values(), *songs.values()]
        )
        expected.append(
            (len(expected) + 1, float(error + l2_penalty), error / len(ratings))
        )
    assert_same_rows(
        training.als_until_converged(spark, tiny_dir, store_dir).collect(), expected
    )
    assert_same_rows(
        flatten_vectors(read_stored_rows(spark, store_dir, schemas.SONG_VECTORS)),
        flatten_vectors(songs),
    )


def test_holdout_predictions_use_model_fit_on_training_split_only(
    spark, awkward_dir, log
):
    ratings = read_valid_ratings(awkward_dir)
    predictions = training.als_holdout_predictions(spark, awkward_dir).collect()
    assert is_within_sampling_error(len(predictions), 0.1, len(ratings))
    held_out = {row.triplet_id: ratings.pop(row.triplet_id) for row in predictions}
    users, songs = brute_force.als(
        ratings.values(), brute_force.make_initial_factors(ratings.values())
    )
    expected = [
        (
            triplet_id,
            plays,
            (
                float(users[user] @ songs[song])
                if user in users and song in songs
                else None
            ),
        )
        for triplet_id, (user, song, plays) in held_out.items()
    ]
    assert_same_rows(predictions, expected)
    assert "mse" in log.text


def test_trial_model_trains_on_sample_without_overwriting_served_model(
    spark, small_dir, store_dir
):
    valid_ratings = read_valid_ratings(small_dir)
    actual = training.train_on_sample(spark, small_dir, store_dir).collect()
    sampled = {row.triplet_id: valid_ratings[row.triplet_id] for row in actual}
    assert is_within_sampling_error(len(sampled), 0.1, len(valid_ratings))
    assert (
        sampled.keys()
        == {
            row[0]
            for row in read_stored_rows(spark, store_dir, schemas.SAMPLED_TRIPLETS)
        }
        & valid_ratings.keys()
    )
    _, norms = brute_force.als(
        sampled.values(), {song: np.sqrt([5]) / 2 for _, song, _ in sampled.values()}
    )
    expected = [
        (key, song, plays, float(norms[song][0] / np.sqrt(5)))
        for key, (_, song, plays) in sampled.items()
    ]
    assert_same_rows(actual, expected)
    assert len(read_stored_rows(spark, store_dir, schemas.TRIAL_SONG_VECTORS)) == len(
        norms
    )
    assert read_stored_rows(spark, store_dir, schemas.SONG_VECTORS) == []


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_batch_merge_is_idempotent_and_updates_ranking_and_model(
    spark, data_dir, store_dir
):
    totals = read_play_counts(data_dir)
    stored_factors = read_valid_vectors(data_dir, "song_vectors")
    for user, song, count in read_valid_ratings(data_dir).values():
        totals[user, song] += count
    merged = [(*pair, total) for pair, total in totals.items()]
    plays = Counter()
    predicted = Counter()
    users, songs = brute_force.als(
        merged, {song: stored_factors.get(song, np.full(5, 0.5)) for _, song in totals}
    )
    for user, song, total in merged:
        plays[song] += total
        predicted[song] += float(users[user] @ songs[song])
    popular = sorted((-total, song) for song, total in plays.items() if total > 150)
    ranks = {song: rank for rank, (_, song) in enumerate(popular, 1)}
    expected = [
        (song, plays[song], ranks.get(song), *map(float, songs[song]), predicted[song])
        for song in songs
    ]
    assert_same_rows(
        training.merge_rank_and_retrain(spark, data_dir, store_dir).collect(), expected
    )
    rerun_rows = training.merge_rank_and_retrain(
        spark, data_dir, store_dir, settings=AlsSettings(rounds=1)
    ).collect()
    assert_same_rows([row[:3] for row in rerun_rows], [row[:3] for row in expected])


def test_rejects_partially_saved_model_after_failed_retraining(
    spark, tiny_dir, store_dir, monkeypatch
):
    original_save = Store.save

    def fail_on_user_vectors(store, spec, df):
        if spec == schemas.USER_VECTORS:
            raise OSError("disk full")
        return original_save(store, spec, df)

    monkeypatch.setattr(Store, "save", fail_on_user_vectors)
    with pytest.raises(OSError, match="disk full"):
        training.merge_rank_and_retrain(
            spark, tiny_dir, store_dir, settings=AlsSettings(rounds=1)
        )
    with pytest.raises(ValueError, match="do not belong"):
        training.predict_play_counts(spark, tiny_dir, store_dir)


def test_resuming_from_equal_components_matches_uninterrupted_training(spark, tiny_dir):
    ratings_df = read_ratings(Store(spark, tiny_dir))
    resumed = als.resume_training(
        ratings_df, als.train_songs_from_constant(ratings_df)
    ).songs.collect()
    uninterrupted = als.train_songs_from_constant(
        ratings_df, AlsSettings(rounds=6)
    ).collect()
    assert_same_rows(flatten_vectors(resumed), flatten_vectors(uninterrupted))


def test_warm_start_resumes_from_constant_initialized_model(spark, tiny_dir, store_dir):
    training.train_song_model(
        spark, tiny_dir, store_dir, settings=AlsSettings(rounds=1)
    )
    resumed = training.als_warm_start(spark, tiny_dir, store_dir).collect()
    ratings = read_valid_ratings(tiny_dir).values()
    _, norms = brute_force.als(
        ratings, {song: np.sqrt([5]) / 2 for _, song, _ in ratings}, rounds=4
    )
    assert all(len(set(row[2:])) == 1 for row in resumed)
    assert_same_rows(
        resumed,
        [
            (song, True, *[norm / np.sqrt(5)] * 5)
            for song, norm in flatten_vectors(norms)
        ],
    )
