"""Tests for deploying the service from a raw listen log, with custom table names that downstream jobs also use."""

from collections import Counter
from pathlib import Path

import pytest

from playlens.plans import popularity
from playlens.plans.deployment import StorageLayout, deploy_from_listen_log
from tests.support import (
    assert_same_rows,
    read_input_rows,
    is_within_sampling_error,
    collect_sorted_rows,
    write_tables,
)


def get_expected_loaded_pairs(data_dir):
    lines = (
        row["line_text"].split("\t")
        for row in read_input_rows(data_dir, "listen_lines")
    )
    plays = Counter(
        (f[0], f"{f[3]}|||{f[5]}")
        for f in lines
        if len(f) == 6 and f[0] and f[3] and f[5]
    )
    return {
        (user, song): n
        for (user, song), n in plays.items()
        if n < 1000 and len(user) < 13 and len(song) < 60
    }


def compute_expected_song_factors(play_counts):
    """Return the value shared by each song's five components after three ALS rounds from constant initialization."""
    factors = {song: 0.5 for _, song in play_counts}
    for solved_ix, fixed_ix in [(0, 1), (1, 0)] * 3:
        rhs, gram = Counter(), Counter()
        for pair, plays in play_counts.items():
            rhs[pair[solved_ix]] += plays * factors[pair[fixed_ix]]
            gram[pair[solved_ix]] += 5 * factors[pair[fixed_ix]] ** 2
        factors = {key: rhs[key] / (1 + gram[key]) for key in rhs}
    return factors


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_every_loaded_song_is_counted_sampled_trained_and_served(spark, data_dir):
    play_counts = get_expected_loaded_pairs(data_dir)
    startup_songs = {row["song"] for row in read_input_rows(data_dir, "startup_songs")}
    factors = compute_expected_song_factors(play_counts)
    n_loaded = Counter(song for _, song in play_counts)

    def compute_last_neighbor_distance(song):
        return sorted(5 * (factors[song] - other) ** 2 for other in factors.values())[
            :20
        ][-1]

    rows = deploy_from_listen_log(spark, data_dir).collect()
    assert_same_rows(
        [(row.song, row.n_loaded, row.factor, row.last_distance) for row in rows],
        [
            (
                song,
                n,
                factors[song],
                compute_last_neighbor_distance(song) if song in startup_songs else None,
            )
            for song, n in n_loaded.items()
        ],
    )
    assert all(row.n_sampled <= row.n_loaded for row in rows)
    assert is_within_sampling_error(
        sum(row.n_sampled for row in rows), 0.1, len(play_counts)
    )


def test_deployment_and_downstream_jobs_use_custom_table_names(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        listen_lines=[
            (1, "fan\t\t\ta\t\tb"),
            (2, "a name too long\t\t\ta\t\tb"),
            (3, "cut off"),
        ],
        startup_songs=[(1, "a|||b")],
        triplets=[(1, "fan", "old", "9")],
        request_history=[("old", ["old"])],
    )
    deploy_from_listen_log(
        spark,
        data_dir,
        store_dir,
        layout=StorageLayout("live", "dev", "n", "m", "h"),
        share=1.0,
    )
    table_paths = {
        str(path.parent.relative_to(store_dir)): path
        for path in Path(store_dir).glob("**/0000000001-*")
    }
    for name in (
        "live/n",
        "dev/n",
        "live/m",
        "live/h",
        "load_rejects",
        "listen_rejects",
    ):
        assert spark.read.parquet(str(table_paths[name])).count() == 1
    assert spark.read.parquet(str(table_paths["live/h"])).first().songs == ["a|||b"]
    assert collect_sorted_rows(
        popularity.plays_per_song(spark, data_dir, store_dir)
    ) == [("a|||b", 1, 1)]


@pytest.mark.parametrize(
    "wrong",
    [{"sample_database": "music"}, {"model": "triplets"}, {"database": "../up"}],
)
def test_layout_rejects_name_collisions_and_path_traversal(wrong):
    with pytest.raises(ValueError):
        StorageLayout(**wrong)
