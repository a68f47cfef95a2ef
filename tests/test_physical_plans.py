"""Regression tests for the physical plans that keep jobs efficient on large tables."""

import re

import pytest

from playlens.cli import discover_jobs
from playlens.operators import als
from playlens.operators.rating_matrix import RatingMatrix
from playlens.operators.ridge import fit_ridge_per_key
from playlens.plans.inputs import read_ratings, read_song_model
from playlens.sources.files import InputTable
from playlens.sources.store import Store
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield


def find_shuffle_exchanges(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("decode_requests", []),
        ("load_song_model", []),
        ("split_triplets_ten_ways", []),
        ("sample_listen_lines", []),
        ("top_three_triplets", []),
        ("predict_play_counts", []),
        ("explore_triplets", ["SinglePartition"]),
        ("triplet_domain_counts_approx", ["SinglePartition", "hashpartitioning"]),
        ("plays_per_song", ["hashpartitioning"]),
        ("popular_songs_chart", ["hashpartitioning"]),
        ("als_user_step", ["hashpartitioning"]),
        ("fm_predict", ["hashpartitioning"]),
    ],
)
def test_jobs_have_only_expected_shuffles(spark, tiny_dir, name, expected):
    assert (
        find_shuffle_exchanges(
            get_physical_plan(discover_jobs()[name](spark, tiny_dir))
        )
        == expected
    )


def test_chart_uses_column_pruning_partial_aggregation_and_top_k(spark, tiny_dir):
    plan = get_physical_plan(discover_jobs()["popular_songs_chart"](spark, tiny_dir))
    assert "ReadSchema: struct<song:string,play_count:string>" in plan
    assert "PushedFilters: [IsNotNull(song)]" in plan
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name",
    [
        "search_triplets_by_song",
        "load_triplets",
        "unusable_triplets",
        "profile_tsv_to_csv",
    ],
)
def test_jobs_scan_input_once(spark, tiny_dir, monkeypatch, name):
    original_read = InputTable.read
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    monkeypatch.setattr(
        InputTable,
        "read",
        lambda table: original_read(table).mapInArrow(count_scans, table.spec.schema),
    )
    discover_jobs()[name](spark, tiny_dir).collect()
    assert scan_count.value == 1


def test_song_filter_is_pushed_down_to_scan(spark, tiny_dir):
    assert "EqualTo(song,wanted)" in get_physical_plan(
        read_song_model(Store(spark, tiny_dir)).filter("song = 'wanted'")
    )


def test_training_iteration_shuffles_only_per_song_sums(spark, tiny_dir):
    with RatingMatrix(read_ratings(Store(spark, tiny_dir)), rank=2) as matrix:
        song_factors = als.varied_start(matrix.songs, 2)
        user_factors = fit_ridge_per_key(
            matrix.with_songs(song_factors),
            "user_id",
            matrix.song_columns,
            "plays",
            1.0,
        )
        joined_df = matrix.with_users(
            matrix.by_user, user_factors.select("user_id", "vectors")
        )
        plan = get_physical_plan(
            fit_ridge_per_key(joined_df, "song_id", matrix.user_columns, "plays", 1.0)
        )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+).*ENSURE_REQUIREMENTS", plan
    ) == ["song_id"]
