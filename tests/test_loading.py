"""Tests for batch job outputs: exports, quarantined records, stored tables and reports."""

import csv
import io

import pytest

from playlens import schemas
from playlens.operators.ingest import LengthLimits
from playlens.plans import (
    auditing,
    exploring,
    loading,
    popularity,
    recommending,
    training,
)
from tests import awkward
from tests.support import (
    read_input_rows,
    read_part_files,
    collect_sorted_rows,
    read_stored_rows,
    read_valid_ratings,
    write_tables,
)


def read_csv_parts(folder):
    return [
        list(csv.reader(io.StringIO(text, newline="")))
        for text in read_part_files(folder)
    ]


def read_request_history(data_dir):
    return {
        row["song"]: row["songs"]
        for row in read_input_rows(data_dir, "request_history")
    }


def test_profile_head_is_exported_in_file_order(
    spark, awkward_dir, store_dir, at_scale
):
    lines = sorted(
        (row["line_no"], row["line_text"])
        for row in read_input_rows(awkward_dir, "profile_lines")
    )
    expected = [text.split("\t") for _, text in lines[:150] if text.count("\t") == 2]
    loading.profile_head_to_csv(spark, awkward_dir, store_dir)
    head_df = loading.profile_head_to_csv(spark, awkward_dir, store_dir, lines=150)
    assert collect_sorted_rows(head_df) == [
        (row_no, *record) for row_no, record in enumerate(expected, 1)
    ]
    parts = read_csv_parts(f"{store_dir}/profile_head_csv")
    assert len(parts) > 1 and all(
        part[0] == ["user", "song", "count"] for part in parts
    )
    assert [record for part in parts for record in part[1:]] == expected

    loading.profile_replay_file(spark, awkward_dir, store_dir, lines=150)
    assert [
        record
        for part in read_csv_parts(f"{store_dir}/profile_replay_csv")
        for record in part
    ] == expected


def test_load_overwrites_table_and_counters_reconcile(
    spark, awkward_dir, store_dir, log
):
    lenient_count = loading.load_triplets(
        spark, awkward_dir, store_dir, limits=LengthLimits(user=41)
    ).count()
    counters = loading.load_triplets_counters(spark, awkward_dir, store_dir).first()
    assert (
        counters.n_lines
        == sum(counters[1:])
        == len(read_input_rows(awkward_dir, "triplet_lines"))
    )
    assert (
        len(read_stored_rows(spark, store_dir, schemas.TRIPLETS))
        == counters.n_loaded
        < lenient_count
    )
    assert (
        len(read_stored_rows(spark, store_dir, schemas.LOAD_REJECTS))
        == counters.n_malformed + counters.n_too_long
    )
    assert f"loaded {counters.n_loaded} records" in log.text


def test_ranking_pipeline_loads_or_rejects_every_profile_line(
    spark, awkward_dir, store_dir
):
    popularity.profile_to_popular_songs(spark, awkward_dir, store_dir)
    table_specs = schemas.PROFILE_REJECTS, schemas.LOAD_REJECTS, schemas.TRIPLETS
    outputs = [read_stored_rows(spark, store_dir, spec) for spec in table_specs]
    assert all(outputs) and sum(map(len, outputs)) == len(
        read_input_rows(awkward_dir, "profile_lines")
    )
    assert len({row[0] for row in outputs[1] + outputs[2]}) == len(
        outputs[1] + outputs[2]
    )


def test_every_record_is_either_typed_or_quarantined(spark, awkward_dir, store_dir):
    quarantined = collect_sorted_rows(
        loading.unusable_triplets(spark, awkward_dir, store_dir)
    )
    typed = read_stored_rows(spark, store_dir, schemas.TYPED_TRIPLETS)
    assert typed == sorted(
        (key, *rating) for key, rating in read_valid_ratings(awkward_dir).items()
    )
    input_rows = read_input_rows(awkward_dir, "triplets")
    assert sorted(row[0] for row in typed + quarantined) == sorted(
        row["triplet_id"] for row in input_rows
    )


def test_strict_mode_fails_before_writing(spark, awkward_dir, store_dir):
    with pytest.raises(ValueError, match="bad count"):
        loading.unusable_triplets(spark, awkward_dir, store_dir, strict=True)
    assert read_stored_rows(spark, store_dir, schemas.TYPED_TRIPLETS) == []


def test_merge_is_idempotent_and_accumulates_new_batches(spark, tmp_path, store_dir):
    def merge_batch(name, *tracks):
        listens = [("fan", None, None, "Band", None, track) for track in tracks]
        triplets = [(1, "fan", "Band|||old", "4"), (2, "fan", "Band|||old", "6")]
        data_dir = write_tables(tmp_path / name, triplets=triplets, listens=listens)
        return [
            row[1:]
            for row in collect_sorted_rows(
                loading.merge_listens_into_triplets(spark, data_dir, store_dir)
            )
        ]

    expected_first = [("Band|||new", 1, "inserted"), ("Band|||old", 12, "updated")]
    assert merge_batch("monday", "old", "old", "new") == expected_first
    assert merge_batch("monday again", "new", "old", "old") == expected_first
    assert merge_batch("tuesday", "new") == [
        ("Band|||new", 2, "updated"),
        ("Band|||old", 12, "unchanged"),
    ]


def test_ranking_and_training_use_merged_plays_until_next_load(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        triplets=[(1, "fan", "Band|||old", "150")],
        listens=[("fan", None, None, "Band", None, track) for track in ("old", "new")],
        triplet_lines=[(1, "fan,Band|||old,200")],
    )

    def get_ranking_after(job):
        job(spark, data_dir, store_dir)
        return collect_sorted_rows(popularity.popular_songs(spark, data_dir, store_dir))

    assert get_ranking_after(loading.merge_listens_into_triplets) == [
        ("Band|||old", 151, 1)
    ]
    assert training.train_song_model(spark, data_dir, store_dir).count() == 2
    assert get_ranking_after(loading.load_triplets) == [("Band|||old", 200, 1)]
    assert get_ranking_after(loading.merge_listens_into_triplets) == [
        ("Band|||old", 201, 1)
    ]


def test_save_frequent_triplets_is_idempotent(spark, awkward_dir, store_dir):
    first_run = collect_sorted_rows(
        exploring.save_frequent_triplets(spark, awkward_dir, store_dir)
    )
    assert (
        collect_sorted_rows(
            exploring.save_frequent_triplets(spark, awkward_dir, store_dir)
        )
        == first_run
    )


def test_explore_triplets_logs_schema_and_100_records(spark, awkward_dir, log):
    exploring.explore_triplets(spark, awkward_dir)
    assert "play_count:string" in log.text and log.text.count("frequent:") == 100


def test_song_request_updates_history_only_for_known_songs(
    spark, awkward_dir, store_dir
):
    assert recommending.answer_song_request(
        spark, awkward_dir, store_dir, song="unknown"
    ).isEmpty()
    assert read_stored_rows(spark, store_dir, schemas.REQUEST_HISTORY) == []
    recommendations = [
        row[2]
        for row in collect_sorted_rows(
            recommending.answer_song_request(spark, awkward_dir, store_dir)
        )
    ]
    history = dict(read_stored_rows(spark, store_dir, schemas.REQUEST_HISTORY))
    assert history == read_request_history(awkward_dir) | {
        awkward.HOT_SONG: recommendations
    }


def test_popular_song_recommendations_are_saved_to_history(
    spark, awkward_dir, store_dir
):
    recommendations = {}
    for song, _, _, related_song, _ in collect_sorted_rows(
        recommending.related_for_popular_songs(spark, awkward_dir, store_dir)
    ):
        recommendations.setdefault(song, []).append(related_song)
    assert (
        dict(read_stored_rows(spark, store_dir, schemas.REQUEST_HISTORY))
        == read_request_history(awkward_dir) | recommendations
    )


def test_refresh_history_is_idempotent(spark, awkward_dir, store_dir):
    first_run, second_run = (
        collect_sorted_rows(recommending.refresh_history(spark, awkward_dir, store_dir))
        for _ in range(2)
    )
    assert {row[1] for row in first_run} == {"changed", "not_in_model"}
    assert {row[1] for row in second_run} == {"unchanged", "not_in_model"}
    assert [(row[0], row[3]) for row in second_run] == [
        (row[0], row[3]) for row in first_run
    ]


def test_report_files_preserve_paragraph_order(spark, awkward_dir, store_dir):
    paragraphs = collect_sorted_rows(
        auditing.recommendation_report(spark, awkward_dir, store_dir)
    )
    assert "".join(read_part_files(f"{store_dir}/report")) == "".join(
        text for _, text in paragraphs
    )
