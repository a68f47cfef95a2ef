"""Tests for factorization machine (FM) training against a per-sample SGD reference and loss thresholds."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from playlens import schemas
from playlens.operators.fm import baseline, pairs, training
from playlens.operators.fm.descent import SgdSettings
from playlens.plans import factorization, factorization_sql
from playlens.plans.inputs import read_ratings
from playlens.session import estimate_size_bytes
from playlens.sources.store import Store
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    read_input_rows,
    simulate_executor_loss,
    read_stored_rows,
    read_valid_ratings,
    write_tables,
)

MAX_LOSS = math.log(1e15)
WEIGHTS = [[0.3, 0.2, 0.1, 0.4], [0.5, 0.1, 0.2, 0.3], [0.2, -0.6, 0.1, 0.0]]


def read_samples_and_weights(data_dir):
    samples = sorted(
        read_input_rows(data_dir, "fm_samples"), key=lambda sample: sample["sample_id"]
    )
    return samples, {
        row["feature_ix"]: np.array(row["weights"])
        for row in read_input_rows(data_dir, "fm_weights")
    }


def shard_samples(samples, ids_per_shard=1000):
    shards = defaultdict(list)
    for sample in samples:
        shards[sample["sample_id"] // ids_per_shard].append(sample)
    return list(shards.values())


def flatten_weights(weights):
    return [(feature, *map(float, vector)) for feature, vector in dict(weights).items()]


def log_loss(predictions):
    true_class_probs = np.array(
        [
            row.probability if row.is_positive else 1 - row.probability
            for row in predictions
        ]
    )
    return -np.log(true_class_probs.clip(1e-15, 1 - 1e-15)).mean()


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_sgd_round_matches_per_sample_reference(spark, data_dir):
    samples, weights = read_samples_and_weights(data_dir)
    expected = brute_force.fm_round(shard_samples(samples), weights)
    assert_same_rows(
        factorization.fm_sgd_round(spark, data_dir).collect(), flatten_weights(expected)
    )


def test_processing_shards_in_batches_matches_reference(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("playlens.operators.fm.weights.SHARDS_AT_ONCE", 2)
    samples, weights = read_samples_and_weights(awkward_dir)
    expected = brute_force.fm_round(shard_samples(samples, 100), weights)
    assert_same_rows(
        factorization.fm_sgd_round(spark, awkward_dir, ids_per_shard=100).collect(),
        flatten_weights(expected),
    )


@pytest.mark.parametrize("scale", [None, "at_scale"])
def test_regularized_rounds_learn_only_from_training_samples(
    spark, request, awkward_dir, scale
):
    if scale:
        request.getfixturevalue(scale)
    (samples, weights), store = read_samples_and_weights(awkward_dir), Store(
        spark, awkward_dir
    )
    train, valid = (
        [sample for sample in samples if (sample["sample_id"] < 1500) == is_train]
        for is_train in (True, False)
    )
    tables = (store.source(schemas.FM_SAMPLES), store.read(schemas.FM_WEIGHTS))
    settings = SgdSettings(2, penalty=0.1)
    with training.ShardedTrainer(
        *tables, training.shards_by_id(1000), settings, F.col("sample_id") < 1500
    ) as trainer:
        for _ in range(2):
            losses = [
                brute_force.fm_loss(split, weights, MAX_LOSS)
                for split in (train, valid)
            ]
            assert list(trainer.run_round()) == pytest.approx(losses, abs=1e-9)
            weights = brute_force.fm_round(
                shard_samples(train), weights, passes=2, penalty=0.1
            )
            simulate_executor_loss(spark)
        assert_same_rows(
            flatten_weights(trainer.weights().collect()), flatten_weights(weights)
        )


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_training_reduces_loss_and_preserves_unused_feature_weights(
    spark, data_dir, store_dir
):
    samples, initial_weights = read_samples_and_weights(data_dir)
    trained_weights = {
        row[0]: np.array(row[1:])
        for row in factorization.fm_train(spark, data_dir, store_dir).collect()
    }
    assert trained_weights.keys() == initial_weights.keys()
    assert brute_force.fm_loss(samples, trained_weights) <= 0.95 * brute_force.fm_loss(
        samples, initial_weights
    )
    unused = initial_weights.keys() - {
        feature
        for sample in samples
        for feature, _ in brute_force.fm_entries(sample, initial_weights)
    }
    assert unused and all(
        (trained_weights[feature] == initial_weights[feature]).all()
        for feature in unused
    )
    assert_same_rows(
        flatten_weights(read_stored_rows(spark, store_dir, schemas.FM_WEIGHTS)),
        flatten_weights(trained_weights),
    )


def test_loss_curve_starts_from_stored_weights_and_decreases(spark, awkward_dir, log):
    samples, initial_weights = read_samples_and_weights(awkward_dir)
    curve = sorted(factorization.fm_training_curve(spark, awkward_dir).collect())
    assert [row[:3] for row in curve] == [(round_no, 180, 20) for round_no in range(51)]
    initial_loss = 0.9 * curve[0].train_logloss + 0.1 * curve[0].valid_logloss
    assert initial_loss == pytest.approx(
        brute_force.fm_loss(samples, initial_weights, MAX_LOSS)
    )
    assert curve[-1].train_logloss <= 0.95 * curve[0].train_logloss
    assert "round 50 took" in log.text


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_fit_from_scratch_beats_chance_baseline(spark, data_dir):
    predictions = sorted(factorization.fm_fit_and_score(spark, data_dir).collect())
    samples, _ = read_samples_and_weights(data_dir)
    assert [row[:2] for row in predictions] == [
        (sample["sample_id"], sample["y"] == 1) for sample in samples
    ]
    probabilities_by_entries = defaultdict(list)
    for sample, row in zip(samples, predictions, strict=True):
        valid_features = {
            entry["feature_ix"]
            for entry in sample["features"]
            if (entry["feature_ix"] or 0) >= 0
        } - {None}
        probabilities_by_entries[
            frozenset(brute_force.fm_entries(sample, valid_features))
        ].append(row.probability)
    for entries, probabilities in probabilities_by_entries.items():
        assert np.ptp(probabilities) < 1e-12
        assert len(entries) > 1 or probabilities[0] == 0.5
    assert log_loss(predictions) <= 0.95 * math.log(2)


@pytest.mark.parametrize("shift", [0, 500_000, 2**40])
def test_fit_from_scratch_learns_rare_features_regardless_of_id_offset(
    spark, tmp_path, shift
):
    rng = np.random.default_rng(1)
    features = (shift + rng.integers(2000, size=(20_000, 2)) + [0, 2000]).tolist()
    samples = [
        (n, float(rng.random() < 0.85), [(ix, 1.0) for ix in pair])
        for n, pair in enumerate(features)
    ]
    assert (
        log_loss(
            factorization.fm_fit_and_score(
                spark, write_tables(tmp_path, fm_samples=samples)
            ).collect()
        )
        < 0.4
    )


def test_fit_from_scratch_matches_for_joined_and_broadcast_weights(
    spark, small_dir, request, monkeypatch
):
    monkeypatch.setattr(baseline, "STEPS", 3)
    broadcast_predictions = factorization.fm_fit_and_score(
        spark, small_dir, factors=2
    ).collect()
    request.getfixturevalue("at_scale")
    with executed_plans(spark) as plans:
        assert_same_rows(
            factorization.fm_fit_and_score(spark, small_dir, factors=2).collect(),
            broadcast_predictions,
        )
    assert sum("FlatMapCoGroupsInArrow" in plan for plan in plans) == 3
    assert not any(re.search(r"Exchange\nInput .*entries#", plan) for plan in plans)


@pytest.mark.parametrize(
    "values", [(1e6, 1e-6), (1e9, 1e-9), (1e-9, 1e9, 3e-9), (1e200, 1.0)]
)
def test_preserves_precision_with_mixed_magnitude_features(spark, tmp_path, values):
    data_dir = write_tables(
        tmp_path,
        fm_samples=[(1, 1.0, list(enumerate(values)))],
        fm_weights=enumerate(WEIGHTS),
    )
    for job in (
        factorization.fm_predict,
        factorization.fm_logloss,
        factorization.fm_gradient,
    ):
        assert_matches_sql(
            job(spark, data_dir),
            getattr(factorization_sql, job.__name__.upper()),
            data_dir,
        )
    samples, weights = read_samples_and_weights(data_dir)
    expected = brute_force.fm_round([samples], weights)
    assert_same_rows(
        factorization.fm_sgd_round(spark, data_dir).collect(),
        flatten_weights(expected),
        tolerance=1e-13,
    )


def test_score_overflow_preserves_sign(spark, tmp_path):
    samples = [(n, 1.0, [(0, 1e200), (2, x)]) for n, x in enumerate([1e200, -1e200])]
    data_dir = write_tables(tmp_path, fm_samples=samples, fm_weights=enumerate(WEIGHTS))
    assert_same_rows(
        factorization.fm_predict(spark, data_dir).collect(), [(0, 2, 0.0), (1, 2, 1.0)]
    )


def test_nan_weights_propagate_to_gradient(spark, tmp_path):
    weights = [(0, WEIGHTS[0]), (1, [math.nan] * 4)]
    data_dir = write_tables(
        tmp_path, fm_samples=[(1, 1.0, [(0, 1.0), (1, 1.0)])], fm_weights=weights
    )
    assert all(
        math.isnan(row.g0)
        for row in factorization.fm_gradient(spark, data_dir).collect()
    )


def test_downstream_jobs_use_rank_of_trained_model(spark, tiny_dir, store_dir):
    weight_rows = factorization.fm_train(
        spark, tiny_dir, store_dir, rounds=2, factors=6
    ).collect()
    weights, (samples, _) = {
        row[0]: np.array(row[1:]) for row in weight_rows
    }, read_samples_and_weights(tiny_dir)
    assert {len(vector) for vector in weights.values()} == {6}
    actual_loss = factorization.fm_logloss(spark, tiny_dir, store_dir).first().logloss
    assert actual_loss == pytest.approx(brute_force.fm_loss(samples, weights, MAX_LOSS))


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_user_song_model_beats_base_rate(spark, data_dir):
    valid_ratings = read_valid_ratings(data_dir)
    predictions = factorization.fm_train_on_triplets(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(key, plays > 5) for key, (_, _, plays) in valid_ratings.items()],
    )
    scored_pairs = {
        (*valid_ratings[row.triplet_id][:2], row.probability) for row in predictions
    }
    assert len(scored_pairs) == len({rating[:2] for rating in valid_ratings.values()})
    base_rate = np.mean([row.is_positive for row in predictions])
    assert log_loss(predictions) <= -0.95 * (
        base_rate * math.log(base_rate) + (1 - base_rate) * math.log(1 - base_rate)
    )


def test_size_estimates_do_not_compound_over_rounds(spark, awkward_dir):
    user_factors_df, song_factors_df = pairs.fit(
        read_ratings(Store(spark, awkward_dir)), F.col("plays") > 5, rounds=6, factors=1
    )
    assert (
        max(estimate_size_bytes(user_factors_df), estimate_size_bytes(song_factors_df))
        < 10**100
    )


@pytest.mark.parametrize("data_dir", ["tiny", "awkward"], indirect=True)
def test_selects_rank_with_lowest_validation_loss(spark, data_dir, log):
    samples = {
        sample["sample_id"]: sample
        for sample in read_input_rows(data_dir, "fm_samples")
    }
    predictions_by_rank = defaultdict(list)
    for row in factorization.fm_choose_factor_length(spark, data_dir).collect():
        predictions_by_rank[row.factor_length].append(
            Row(**row.asDict(), is_positive=samples[row.sample_id]["y"] == 1)
        )
    (validation_ids,) = {
        frozenset(row.sample_id for row in rows if row.is_validation)
        for rows in predictions_by_rank.values()
    }
    assert (
        sorted(predictions_by_rank) == [2, 4, 8]
        and len(validation_ids) == len(samples) // 10
    )
    best_rank = min(
        predictions_by_rank, key=lambda rank: predictions_by_rank[rank][0].valid_logloss
    )
    for rank, rows in predictions_by_rank.items():
        assert sorted(row.sample_id for row in rows) == sorted(samples)
        ((valid_logloss, is_chosen),) = {
            (row.valid_logloss, row.is_chosen) for row in rows
        }
        assert valid_logloss == pytest.approx(
            log_loss([row for row in rows if row.is_validation]), rel=1e-4
        )
        assert (
            is_chosen == (rank == best_rank)
            and f"{rank} factors: training loss" in log.text
        )
        assert log_loss(
            [row for row in rows if not row.is_validation]
        ) <= 0.95 * math.log(2)
        assert all(
            row.probability == 0.5
            for row in rows
            if len(samples[row.sample_id]["features"]) < 2
        )


def test_validation_labels_do_not_leak_into_training(spark, tmp_path):
    def fit_and_score(flipped_ids):
        samples = [
            (n, float(n not in flipped_ids), [(n % 3, 1.0), (3 + n % 4, 1.0)])
            for n in range(40)
        ]
        data_dir = write_tables(tmp_path / str(len(flipped_ids)), fm_samples=samples)
        return factorization.fm_choose_factor_length(
            spark, data_dir, lengths=[3], rounds=1
        ).collect()

    before = fit_and_score(set())
    after = fit_and_score({row.sample_id for row in before if row.is_validation})
    assert_same_rows([row[:4] for row in after], [row[:4] for row in before])
    assert after[0].valid_logloss > before[0].valid_logloss


def test_selects_lowest_rank_without_validation_samples(spark, tmp_path):
    data_dir = write_tables(tmp_path, fm_samples=[(1, 1.0, [(0, 1.0), (1, 1.0)])])
    rows = factorization.fm_choose_factor_length(
        spark, data_dir, lengths=[5, 3], rounds=1
    ).collect()
    assert sorted((row.factor_length, *row[-2:]) for row in rows) == [
        (3, None, True),
        (5, None, False),
    ]


def test_training_models_together_matches_training_separately(spark, awkward_dir):
    (samples, initial_weights), store = read_samples_and_weights(awkward_dir), Store(
        spark, awkward_dir
    )
    trainer_args = (
        store.source(schemas.FM_SAMPLES),
        store.read(schemas.FM_WEIGHTS),
        training.shards_by_id(1000),
    )
    with training.ShardedTrainer(*trainer_args, cuts=[1]) as trainer:
        trainer.run_round()
        combined_weights = dict(trainer.weights().collect())
    for model_slice in (slice(1), slice(1, None)):
        expected = brute_force.fm_round(
            shard_samples(samples),
            {feature: row[model_slice] for feature, row in initial_weights.items()},
        )
        assert_same_rows(
            flatten_weights(
                {feature: row[model_slice] for feature, row in combined_weights.items()}
            ),
            flatten_weights(expected),
        )


def test_every_candidate_learns_rare_features(spark, tmp_path, log):
    rng = np.random.default_rng(1)
    features = (2**40 + rng.integers(2000, size=(20_000, 2)) + [0, 2000]).tolist()
    samples = [
        (n, float(rng.random() < 0.85), [(ix, 1.0) for ix in pair])
        for n, pair in enumerate(features)
    ]
    factorization.fm_choose_factor_length(
        spark, write_tables(tmp_path, fm_samples=samples), rounds=2
    )
    losses = list(map(float, re.findall("training loss ([0-9.]+)", log.text)))
    assert len(losses) == 3 and max(losses) <= 0.95 * math.log(2)
