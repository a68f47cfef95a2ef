"""Streaming jobs that replay archived requests through the late-request filter and the request server.

Given the ``store_dir`` of an interrupted run, each job resumes where that run stopped. To serve a live
topic, see :mod:`playlens.app`.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import app, schemas
from playlens.functions.messages import format_song_list
from playlens.operators import history
from playlens.plans.inputs import create_live_model
from playlens.sources.folders import Folder
from playlens.sources.store import Store
from playlens.sources.tables import ParquetLog
from playlens.sources.topics import RESULT_TOPIC, FolderTopic
from playlens.streaming import server
from playlens.streaming.batches import BatchHandler, running
from playlens.streaming.gate import start_gate
from playlens.streaming.monitor import FirstBatchListener, drain
from playlens.streaming.replay import Consumer, Replay


def gate_requests_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Drop late requests from the stream and log the rest. Per-requester state never expires."""
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("gate")
    log = ParquetLog(work_dir, schemas.PASSED_REQUESTS)
    _create_request_replay(store, work_dir).run_with_restart(
        _create_gate_consumer(work_dir, server.log_requests(log))
    )
    return log.read()


def gate_requests_expiring_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    idle_hours: float = 24.0,
) -> DataFrame:
    """Drop late requests with bounded state: a requester's state expires once idle for over ``idle_hours``.

    Idle time is measured between broker arrival timestamps, so it is independent of micro-batch boundaries.
    """
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("expiring_gate")
    log = ParquetLog(work_dir, schemas.PASSED_REQUESTS)
    state_ttl = timedelta(hours=idle_hours)
    _create_request_replay(store, work_dir).run(
        _create_gate_consumer(
            work_dir, server.log_requests(log), forget_after=state_ttl
        )
    )
    return log.read()


def serve_requests_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert responses to the request stream into the history, quarantining malformed messages. Returns the history."""
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("history_server")
    history_table = store.table(schemas.REQUEST_HISTORY)
    handler = server.update_history(create_live_model(store), history_table)
    _create_request_replay(store, work_dir).run_with_restart(
        _create_gate_consumer(
            work_dir, handler, quarantine=ParquetLog(work_dir, schemas.INVALID_REQUESTS)
        )
    )
    return history.entries(history_table.read())


def serve_requests_restart(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    stop_after_batches: int = 2,
) -> DataFrame:
    """Serve the request stream, logging each response exactly once across a mid-stream server restart."""
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("logging_server")
    log = ParquetLog(work_dir, schemas.ANSWERS)
    _create_request_replay(store, work_dir).run_with_restart(
        _create_gate_consumer(
            work_dir, server.log_answers(create_live_model(store), log)
        ),
        stop_after_batches,
    )
    return log.read().select(
        "msg_seq",
        "requester",
        "song",
        format_song_list(F.col("songs")).alias("related"),
    )


def serve_with_history_cache_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Serve the request stream from the history cache, querying the model only on a cache miss."""
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("caching_server")
    log = ParquetLog(work_dir, schemas.ANSWERS)
    handler = server.answer_with_history_cache(
        create_live_model(store), store.table(schemas.REQUEST_HISTORY), log
    )
    _create_request_replay(store, work_dir).run(
        _create_gate_consumer(work_dir, handler)
    )
    return log.read().select(
        "msg_seq",
        "song",
        "answered_from",
        format_song_list(F.col("songs")).alias("related"),
    )


def publish_recommendations_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish a response to the result topic for each served request. Returns the messages a consumer receives."""
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("publishing_server")
    result_topic = FolderTopic(work_dir, RESULT_TOPIC)
    _create_request_replay(store, work_dir).run(
        _create_gate_consumer(
            work_dir, server.publish_answers(create_live_model(store), result_topic)
        )
    )
    return drain(
        result_topic,
        work_dir / "consumer",
        ParquetLog(work_dir, schemas.RECEIVED_MESSAGES),
    ).drop("arrived_at")


def await_first_recommendations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the server and a result topic listener, and stop both when the first responses arrive.

    This is an end-to-end smoke test of the path from request to result. If no request can be served, the job
    stops when the requests are exhausted and returns no rows.
    """
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("first_answers")
    result_topic = FolderTopic(work_dir, RESULT_TOPIC)
    received_log = ParquetLog(work_dir, schemas.MONITORED_MESSAGES)
    listener = FirstBatchListener(
        result_topic.stream(work_dir / "listener"), work_dir / "listener", received_log
    )
    with running(listener.query):
        consumer = _create_gate_consumer(
            work_dir, server.publish_answers(create_live_model(store), result_topic)
        )
        _create_request_replay(store, work_dir).run(consumer, until=listener.has_heard)
        listener.wait(timeout_seconds=0)
    return received_log.read().select("msg_seq", "msg_key", "msg_value")


def app_serve_stored_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the application on the stored model until its startup requests are served. Returns the history."""
    store = app.run(spark, data_dir, store_dir, pause_seconds=0)
    return history.entries(store.table(schemas.REQUEST_HISTORY).read())


def app_train_then_serve(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the application with training. Returns the startup songs' new recommendations, each with its first factor."""
    store = app.run(spark, data_dir, store_dir, train="true", pause_seconds=0)
    song_vectors = store.read(schemas.SONG_VECTORS)
    served_songs = song_vectors.join(
        store.source(schemas.STARTUP_SONGS), "song", "left_semi"
    )
    recommendations = history.entries(
        store.table(schemas.REQUEST_HISTORY)
        .read()
        .join(served_songs, "song", "left_semi")
    )
    factors = song_vectors.select(
        F.col("song").alias("related_song"), F.col("vectors")[0].alias("related_factor")
    )
    return recommendations.join(factors, "related_song").select(
        *recommendations.columns, "related_factor"
    )


def _create_request_replay(store: Store, work_dir: Folder) -> Replay:
    return Replay(
        store.source(schemas.SONG_REQUESTS), work_dir / "replay", order="msg_seq"
    )


def _create_gate_consumer(
    work_dir: Folder, on_passed: BatchHandler, **options: object
) -> Consumer:
    return partial(
        start_gate, checkpoint=work_dir / "checkpoint", on_passed=on_passed, **options
    )
