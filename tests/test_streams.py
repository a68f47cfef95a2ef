"""Test that streaming state persists across batches and restarts, and that batch retries are idempotent."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playlens import schemas
from playlens.plans import messaging, serving, serving_sql
from playlens.sources.files import create_small_df
from playlens.sources.store import Store
from playlens.sources.tables import ParquetLog, ParquetTable
from playlens.sources.topics import RESULT_TOPIC, FolderTopic
from playlens.streaming import server
from playlens.streaming.batches import MicroBatch, running
from playlens.streaming.gate import start_gate
from playlens.streaming.monitor import FirstBatchListener, start_monitor
from playlens.streaming.replay import Replay
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    read_input_rows,
    collect_sorted_rows,
    settings,
    write_tables,
)

START_TIME = datetime(2025, 2, 1, tzinfo=UTC)


def make_messages_df(spark, requests, song="a"):
    rows = [
        (msg_seq, song, f"{epoch:010d}{requester}", arrived_at)
        for msg_seq, requester, epoch, arrived_at in requests
    ]
    return create_small_df(spark, rows, schemas.MESSAGE)


def generate_skewed_requests():
    """Yield requests, about a third from one hot requester. The others go idle in turn, and some become active again."""
    rng = random.Random(11)
    for n in range(900):
        requester = rng.choice([7, 100 + n // 30, rng.randrange(100, 130)])
        yield 3 * n, requester, rng.randrange(20), START_TIME + timedelta(minutes=n)


def make_collinear_song_vectors(spark, **positions):
    rows = [(song, [x, 0.0, 0.0, 0.0, 0.0]) for song, x in positions.items()]
    return create_small_df(spark, rows, schemas.SONG_VECTORS.schema)


def passed_requests(spark, *songs):
    return create_small_df(
        spark,
        [(n, song, 7, 100) for n, song in enumerate(songs)],
        schemas.PASSED_REQUESTS.schema,
    )


@pytest.mark.parametrize("forget_after", [None, timedelta(minutes=20)])
def test_gate_matches_reference_across_batches_and_restart(
    spark, folder, at_scale, forget_after
):
    log = ParquetLog(folder, schemas.PASSED_REQUESTS)
    checkpoint = folder / "checkpoint"
    start_query = partial(
        start_gate,
        checkpoint=checkpoint,
        on_passed=server.log_requests(log),
        forget_after=forget_after,
    )
    replay = Replay(
        make_messages_df(spark, generate_skewed_requests()),
        folder / "replay",
        order="msg_seq",
    )
    replay.run(start_query, deliveries=1)
    with settings(spark, {"spark.sql.shuffle.partitions": 5}):
        replay.run(start_query)
    assert [
        row[0] for row in collect_sorted_rows(log.read())
    ] == brute_force.get_accepted_msg_seqs(
        generate_skewed_requests(), forget_after or timedelta.max
    )

    state_df = spark.read.load(checkpoint.path, "statestore").select("key.requester")
    requesters_in_state = {requester for (requester,) in state_df.collect()}
    all_requesters = {requester for _, requester, _, _ in generate_skewed_requests()}
    assert (
        requesters_in_state == all_requesters
        if forget_after is None
        else 7 in requesters_in_state and requesters_in_state < all_requesters
    )


def test_state_changelog_size_does_not_grow_with_tracked_requesters(spark, folder):
    topic = FolderTopic(folder, "requests")
    checkpoint = folder / "checkpoint"
    with running(
        start_gate(
            topic.stream(checkpoint),
            checkpoint,
            lambda accepted_df, batch: accepted_df.count(),
        )
    ) as query:
        for batch_id, n_requesters in enumerate([200, 10_000, 200]):
            topic.publish(
                make_messages_df(
                    spark, [(n, n, batch_id, START_TIME) for n in range(n_requesters)]
                ),
                str(batch_id),
            )
            query.processAllAvailable()
    first_batch_bytes, last_batch_bytes = (
        sum(
            f.stat().st_size
            for f in Path(checkpoint.path).rglob(f"{version}.changelog")
        )
        for version in (1, 3)
    )
    assert 0 < last_batch_bytes < 1.5 * first_batch_bytes


@pytest.mark.parametrize(
    ("order", "other"),
    [(None, range(6)), (None, range(1, 6)), ("id", range(1, 6)), ("id", [])],
)
def test_replay_rejects_resuming_with_different_archive(spark, folder, order, other):
    Replay(spark.range(5), folder, order)
    with pytest.raises(ValueError, match="another archive"):
        Replay(spark.createDataFrame([(n,) for n in other], "id long"), folder, order)


def test_partially_failed_batch_is_served_exactly_once(
    spark, awkward_dir, store_dir, monkeypatch
):
    original_upsert, calls = ParquetTable.upsert, []

    def fail_in_second_batch(table, rows):
        calls.append(original_upsert(table, rows))
        if len(calls) == 2:
            raise OSError("lost on purpose")

    monkeypatch.setattr(ParquetTable, "upsert", fail_in_second_batch)
    with pytest.raises(StreamingQueryException, match="lost on purpose"):
        serving.serve_with_history_cache_stream(spark, awkward_dir, store_dir)
    resumed_df = serving.serve_with_history_cache_stream(spark, awkward_dir, store_dir)
    assert_matches_sql(
        resumed_df, serving_sql.SERVE_WITH_HISTORY_CACHE_STREAM, awkward_dir
    )
    assert len(calls) == 4


def test_recommendations_are_logged_and_published_once_per_batch(spark, folder):
    model = server.LiveModel(
        ParquetTable(
            folder,
            schemas.SONG_VECTORS,
            lambda: make_collinear_song_vectors(spark, a=0.0, b=1.0),
        )
    )
    log = ParquetLog(folder, schemas.ANSWERS)
    results_topic = FolderTopic(folder, "results")
    for handler in [
        server.log_answers(model, log),
        server.publish_answers(model, results_topic),
    ] * 2:
        handler(
            passed_requests(spark, "b", None, "unknown", "b"),
            MicroBatch(0, "the batch"),
        )
    assert collect_sorted_rows(log.read().select("msg_seq", "songs")) == [
        (0, ["b", "a"]),
        (3, ["b", "a"]),
    ]
    assert collect_sorted_rows(results_topic.read().drop("arrived_at")) == [
        (0, "b", "b, a"),
        (3, "b", "b, a"),
    ]


def test_running_server_reloads_model_and_quarantines_malformed_messages(spark, folder):
    model = ParquetTable(folder, schemas.SONG_VECTORS)
    history = ParquetTable(folder, schemas.REQUEST_HISTORY)
    topic = FolderTopic(folder, "requests")
    checkpoint = folder / "checkpoint"
    handler = server.update_history(server.LiveModel(model), history)
    quarantine_log = ParquetLog(folder, schemas.INVALID_REQUESTS)
    with running(
        start_gate(
            topic.stream(checkpoint), checkpoint, handler, quarantine=quarantine_log
        )
    ) as query:
        for n, (song, position_of_c) in enumerate([("a", 5.0), ("b", 1.5)]):
            model.replace(
                make_collinear_song_vectors(spark, a=0.0, b=1.0, c=position_of_c)
            )
            topic.publish(
                make_messages_df(
                    spark,
                    [(2 * n, 7, 100, START_TIME), (2 * n + 1, "?", 999, START_TIME)],
                    song,
                ),
                song,
            )
            query.processAllAvailable()
    assert collect_sorted_rows(history.read()) == [
        ("a", ["a", "b", "c"]),
        ("b", ["b", "c", "a"]),
    ]
    assert [row[0] for row in collect_sorted_rows(quarantine_log.read())] == [1, 3]


def test_counts_include_files_that_arrive_between_runs(spark, tmp_path, store_dir):
    def append_and_run(**counts):
        records = [
            (n, "fan", song, str(count))
            for n, (song, count) in enumerate(counts.items())
        ]
        create_small_df(spark, records, schemas.TRIPLET).coalesce(1).write.parquet(
            f"{tmp_path}/triplets.parquet", "append"
        )
        return collect_sorted_rows(
            messaging.popular_songs_stream(spark, str(tmp_path), store_dir)
        )

    assert append_and_run(a=151, b=150, c=200) == [("a", 151), ("c", 200)]
    assert append_and_run(a=-1, b=1) == [("b", 151), ("c", 200)]


def test_monitor_reports_every_message_with_its_batch(spark, awkward_dir, log):
    monitored_rows = collect_sorted_rows(
        messaging.monitor_topic_stream(spark, awkward_dir)
    )
    input_rows = read_input_rows(awkward_dir, "song_requests")
    assert [row[:3] for row in monitored_rows] == sorted(
        (row["msg_seq"], row["msg_key"], row["msg_value"]) for row in input_rows
    )
    batch_ids = [row[3] for row in monitored_rows]
    batch_sizes = Counter(batch_ids)
    assert batch_ids == sorted(batch_ids) and len(batch_sizes) > 1
    assert {row[3:] for row in monitored_rows} == set(batch_sizes.items())
    assert all(
        f"batch {batch_id}: {size} messages" in log.text
        for batch_id, size in batch_sizes.items()
    )
    assert len(
        [record for record in log.records if record.name.endswith("monitor")]
    ) == 11 * len(batch_sizes)


def test_backlog_is_skipped_only_on_first_start(spark, folder):
    topic = FolderTopic(folder, "songs")
    log = ParquetLog(folder, schemas.MONITORED_MESSAGES)
    for msg_seq in range(2):
        topic.publish(
            make_messages_df(spark, [(msg_seq, 7, 100, START_TIME)]), str(msg_seq)
        )
        messages_df = topic.stream(folder / "checkpoint", skip_backlog=True)
        with running(start_monitor(messages_df, folder / "checkpoint", log)) as query:
            query.processAllAvailable()
    assert [row[0] for row in collect_sorted_rows(log.read())] == [1]


def test_first_recommendations_are_prefix_of_full_output(spark, awkward_dir):
    first_recommendations_df = serving.await_first_recommendations(spark, awkward_dir)
    last_seq = collect_sorted_rows(first_recommendations_df)[-1][0]
    prefix_sql = f"SELECT * FROM ({serving_sql.PUBLISH_RECOMMENDATIONS_STREAM}) WHERE msg_seq <= {last_seq}"
    assert_matches_sql(first_recommendations_df, prefix_sql, awkward_dir)
    assert not spark.streams.active


def test_serving_stops_after_first_batch_with_recommendations(
    spark, tmp_path, store_dir
):
    requests = [
        (n, "unknown" if n < 3 else "a", f"{n:010d}7", START_TIME) for n in range(9)
    ]
    data_dir = write_tables(
        tmp_path / "data", song_requests=requests, song_vectors=[("a", [0.0] * 5)]
    )
    first_recommendations = collect_sorted_rows(
        serving.await_first_recommendations(spark, data_dir, store_dir)
    )
    published_df = FolderTopic(
        Store(spark, data_dir, store_dir).stream_folder("first_answers"), RESULT_TOPIC
    ).read()
    assert (
        first_recommendations
        == collect_sorted_rows(published_df.drop("arrived_at"))
        == [(n, "a", "a") for n in (3, 4, 5)]
    )


def test_waiting_on_empty_topic_times_out(folder):
    messages_df = FolderTopic(folder, "results").stream(folder / "checkpoint")
    listener = FirstBatchListener(
        messages_df,
        folder / "checkpoint",
        ParquetLog(folder, schemas.MONITORED_MESSAGES),
    )
    assert not listener.wait(timeout_seconds=0.1)
    assert not listener.query.isActive
