"""Tests that producers publish requests in order, with one requester ID, at the configured rate."""

import time
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from playlens.plans import messaging, popularity
from playlens.sources.store import Store
from playlens.sources.topics import REQUEST_TOPIC, SONG_TOPIC, FolderTopic
from tests import brute_force
from tests.support import read_input_rows, collect_sorted_rows, write_tables


def assert_recent_from_single_requester(values):
    timestamps, (requester_id,) = [int(value[:10]) for value in values], {
        value[10:] for value in values
    }
    assert (
        timestamps == sorted(timestamps)
        and time.time() - 600 < timestamps[0] <= time.time()
    )
    assert (
        str(int(requester_id)) == requester_id and -(2**31) <= int(requester_id) < 2**31
    )


def test_publishes_request_for_each_startup_song(spark, awkward_dir):
    messages = collect_sorted_rows(
        messaging.publish_startup_requests(spark, awkward_dir)
    )
    lines = sorted(
        (row["line_no"], row["song"])
        for row in read_input_rows(awkward_dir, "startup_songs")
        if row["song"]
    )
    assert [row[:2] for row in messages] == lines
    assert_recent_from_single_requester([row[2] for row in messages])


def test_text_file_requests_are_throttled_and_appended_to_topic(
    spark, tmp_path, store_dir
):
    (tmp_path / "startup_songs.txt").write_text("b\n\n a \nb\n")
    messaging.publish_startup_requests(spark, str(tmp_path), store_dir)
    assert (
        messaging.publish_startup_requests(
            spark, str(tmp_path), store_dir, pause_seconds=0.5
        ).count()
        == 3
    )
    topic_rows = collect_sorted_rows(
        Store(spark, str(tmp_path), store_dir).topic(REQUEST_TOPIC).read()
    )
    assert [row[:2] for row in topic_rows] == list(enumerate(["b", " a ", "b"] * 2))
    assert (topic_rows[5][3] - topic_rows[3][3]).total_seconds() >= 1


def test_publishes_requests_for_sample_of_popular_songs(spark, small_dir):
    popular_songs = {
        row.song: row.plays
        for row in popularity.popular_songs(spark, small_dir).collect()
    }
    messages = messaging.request_popular_sample(spark, small_dir).collect()
    assert 0 < len(messages) == len({row.msg_key for row in messages}) <= 20
    assert all(
        (row.plays, row.n_popular) == (popular_songs[row.msg_key], len(popular_songs))
        for row in messages
    )
    assert_recent_from_single_requester([row.msg_value for row in messages])


def test_csv_records_are_replayed_as_requests_in_file_order(spark, awkward_dir):
    messages = collect_sorted_rows(messaging.replay_csv_as_requests(spark, awkward_dir))
    lines = sorted(
        (row["line_no"], row["line_text"])
        for row in read_input_rows(awkward_dir, "triplet_lines")
    )
    records = [
        brute_force.parse_csv_record(text)
        for _, text in lines
        if text != "user,song,count"
    ]
    trim_chars = "".join(map(chr, range(33)))
    assert [row[1] for row in messages] == [
        record[1].strip(trim_chars) for record in records if record
    ]
    assert_recent_from_single_requester([row[2] for row in messages])


def test_replay_preserves_byte_order_mark_on_first_line(spark, tmp_path):
    data_dir = write_tables(tmp_path, triplet_lines=[(1, "\ufeffuser,song,count")])
    assert collect_sorted_rows(messaging.replay_csv_to_topic(spark, data_dir)) == [
        ("key", "song")
    ]


def test_replay_respects_batch_size_and_file_order(spark, tmp_path, store_dir):
    lines = [(n, f"fan,song {n},1") for n in (4, 8, 2, 0, 7, 5, 1, 6, 3)]
    data_dir = write_tables(tmp_path / "data", triplet_lines=lines)
    replayed_df = messaging.replay_csv_to_topic(
        spark, data_dir, store_dir, lines_per_batch=2
    )
    assert collect_sorted_rows(replayed_df) == [("key", f"song {n}") for n in range(9)]
    topic_rows = sorted(
        Store(spark, data_dir, store_dir).topic(SONG_TOPIC).read().collect()
    )
    assert len({row.msg_seq for row in topic_rows}) == 9
    assert [row.msg_value for row in topic_rows] == [f"song {n}" for n in range(9)]
    assert max(Counter(row.arrived_at for row in topic_rows).values()) == 2


def test_replay_publishes_appended_lines_once_and_rejects_modified_lines(
    spark, tmp_path, store_dir
):
    def replay(songs):
        lines = [(n - 1, f"fan,{song},1") for n, song in enumerate(songs)]
        replayed_df = messaging.replay_csv_to_topic(
            spark, write_tables(tmp_path / songs, triplet_lines=lines), store_dir
        )
        return "".join(song for _, song in collect_sorted_rows(replayed_df))

    assert [replay(songs) for songs in ("abc", "abcde", "abcde")] == [
        "abc",
        "abcde",
        "abcde",
    ]
    with pytest.raises(ValueError, match="another archive"):
        replay("abxde")


def write_profile(folder, songs):
    lines = [(2 * n, f"fan\t{song}\t1") for n, song in enumerate(songs)]
    return write_tables(folder / songs, profile_lines=reversed(lines))


def test_archive_replay_resumes_in_order_after_append_and_rejects_replaced_archive(
    spark, tmp_path, store_dir
):
    def replay(songs):
        return collect_sorted_rows(
            messaging.replay_profile_archive(
                spark, write_profile(tmp_path, songs), store_dir
            )
        )

    expected = [
        (n + 1, 2 * n, 1 + n // 3, "key", song) for n, song in enumerate("dbeac")
    ]
    assert [replay(songs) for songs in ("dbe", "dbeac", "dbeac")] == [
        expected[:3],
        expected,
        expected,
    ]
    archive = "".join(
        path.read_text() for path in sorted(Path(store_dir).glob("**/part-*.csv"))
    )
    assert archive == "".join(
        f'"{2 * n}","fan","{song}","1"\n' for n, song in enumerate("dbeac")
    )
    for replacement in ("dbxac", "dbe"):
        with pytest.raises(ValueError, match="another archive"):
            replay(replacement)


def test_throttled_archive_replay_resumes_after_failure_without_duplicates(
    spark, tmp_path, store_dir, monkeypatch
):
    data_dir = write_profile(tmp_path, "abcde")
    original_publish = FolderTopic.publish

    def publish_and_fail(topic, messages, label):
        original_publish(topic, messages, label)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="connection lost"
    ):
        patch.setattr(FolderTopic, "publish", publish_and_fail)
        messaging.replay_profile_archive(spark, data_dir, store_dir, pause_seconds=0.3)
    replayed_rows = collect_sorted_rows(
        messaging.replay_profile_archive(spark, data_dir, store_dir, pause_seconds=0.3)
    )
    assert [(row[0], row[4]) for row in replayed_rows] == list(enumerate("abcde", 1))
    topic_rows = collect_sorted_rows(
        FolderTopic(
            Store(spark, data_dir, store_dir).stream_folder("profile_replay"),
            SONG_TOPIC,
        ).read()
    )
    assert all(
        (later[3] - earlier[3]).total_seconds() >= 0.3
        for earlier, later in pairwise(topic_rows)
    )
