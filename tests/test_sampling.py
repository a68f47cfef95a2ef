"""Tests that samples and splits are unbiased, complete and independent of partitioning."""

from collections import Counter, defaultdict

import pytest

from playlens import schemas
from playlens.operators import sampling as operators
from playlens.plans import exploring, popularity, sampling
from tests.support import (
    parse_count,
    sort_rows,
    read_input_rows,
    is_within_sampling_error,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "data_dir", ["small", "awkward"], indirect=True
)


def records(data_dir, table_name, schema):
    return [
        tuple(row[field] for field in schema.fieldNames())
        for row in read_input_rows(data_dir, table_name)
    ]


def test_seeded_sample_is_independent_of_partitioning(spark):
    df = spark.range(2000)
    sampled_rows = collect_sorted_rows(
        operators.sample_bernoulli(df, "id", 0.2, seed=4)
    )
    assert sampled_rows == collect_sorted_rows(
        operators.sample_bernoulli(df.repartition(7), "id", 0.2, seed=4)
    )
    assert is_within_sampling_error(
        len(
            set(sampled_rows)
            & set(
                collect_sorted_rows(operators.sample_bernoulli(df, "id", 0.2, seed=5))
            )
        ),
        0.04,
        2000,
    )


@PARAMETRIZE_DATASETS
def test_dev_table_is_overwritten_with_unbiased_ten_percent_sample(
    spark, data_dir, store_dir
):
    triplets = sort_rows(records(data_dir, "triplets", schemas.TRIPLET))
    sampling.sample_triplets_to_store(spark, data_dir, store_dir, share=1.0)
    sampled_rows = collect_sorted_rows(
        sampling.sample_triplets_to_store(spark, data_dir, store_dir)
    )
    assert (
        sampled_rows
        == read_stored_rows(spark, store_dir, schemas.SAMPLED_TRIPLETS)
        == sort_rows(set(sampled_rows) & set(triplets))
    )
    top_song = Counter(row[2] for row in triplets).most_common(1)[0][0]
    for group in (
        triplets,
        triplets[: len(triplets) // 2],
        [row for row in triplets if row[2] == top_song],
    ):
        assert is_within_sampling_error(
            len(set(sampled_rows) & set(group)), 0.1, len(group)
        )


@PARAMETRIZE_DATASETS
def test_samples_exactly_one_percent_of_lines(spark, data_dir):
    lines = sorted(records(data_dir, "listen_lines", schemas.LINES))
    sampled_rows = collect_sorted_rows(sampling.sample_listen_lines(spark, data_dir))
    assert len(sampled_rows) == len(set(sampled_rows) & set(lines)) == len(lines) // 100
    assert is_within_sampling_error(
        len(set(sampled_rows) & set(lines[: len(lines) // 2])), 0.5, len(sampled_rows)
    )


def test_samples_about_five_model_songs(spark, small_dir):
    songs = {row["song"] for row in read_input_rows(small_dir, "song_vectors")}
    sampled_rows = [
        row
        for seed in range(12)
        for row in sampling.sample_model_songs(spark, small_dir, seed=seed).collect()
    ]
    assert is_within_sampling_error(len(sampled_rows), 5 / len(songs), 12 * len(songs))
    assert all(row.song in songs and row.n_songs == len(songs) for row in sampled_rows)


def test_sample_of_tiny_model_includes_all_songs(spark, tmp_path):
    data_dir = write_tables(tmp_path, song_vectors=[(song, []) for song in "abcde"])
    assert collect_sorted_rows(sampling.sample_model_songs(spark, data_dir)) == [
        (song, 5) for song in "abcde"
    ]


@PARAMETRIZE_DATASETS
def test_ten_way_split_is_balanced_and_totals_reconcile(spark, data_dir):
    split_rows = sampling.split_triplets_ten_ways(spark, data_dir).collect()
    assert sort_rows(row[:4] for row in split_rows) == sort_rows(
        records(data_dir, "triplets", schemas.TRIPLET)
    )
    counts = [
        [
            parse_count(row.play_count) or 0
            for row in split_rows
            if row.split_no == split_no
        ]
        for split_no in range(10)
    ]
    assert all(
        is_within_sampling_error(len(split), 0.1, len(split_rows)) for split in counts
    )
    expected = [
        (split_no, len(split), sum(split), sum(map(sum, counts)))
        for split_no, split in enumerate(counts)
    ]
    assert collect_sorted_rows(sampling.split_play_totals(spark, data_dir)) == expected


@PARAMETRIZE_DATASETS
def test_sampled_popularity_is_within_margin_of_error(spark, data_dir):
    counts = defaultdict(list)
    for _, _, song, raw_count in records(data_dir, "triplets", schemas.TRIPLET):
        if song is not None and parse_count(raw_count) is not None:
            counts[song].append(parse_count(raw_count))
    estimates = dict(popularity.popular_songs_from_sample(spark, data_dir).collect())
    assert (
        estimates
        and estimates.keys() <= counts.keys()
        and min(estimates.values()) > 150
    )
    for song, plays in counts.items():
        margin = 25 * sum(count**2 for count in plays) ** 0.5
        assert (
            abs(estimates[song] - sum(plays)) <= margin
            if song in estimates
            else sum(plays) <= 150 + margin
        )


@PARAMETRIZE_DATASETS
def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    exact = exploring.triplet_domain_counts(spark, data_dir).first()
    estimated = exploring.triplet_domain_counts_approx(spark, data_dir).first()
    assert estimated.n_rows == exact.n_rows
    assert tuple(estimated) == pytest.approx(tuple(exact), rel=0.02)
