"""Jobs that publish messages, monitor topics, or maintain streaming counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlens import schemas
from playlens.functions.chance import DEFAULT_SEED
from playlens.operators import ingest, popularity, sampling
from playlens.plans.inputs import read_play_counts
from playlens.plans.sampling import SONGS_TO_REQUEST
from playlens.session import materialize
from playlens.sources.store import Store
from playlens.sources.tables import ParquetLog
from playlens.sources.topics import REQUEST_TOPIC, SONG_TOPIC, FolderTopic
from playlens.streaming import counts, producers
from playlens.streaming.batches import running
from playlens.streaming.monitor import start_monitor
from playlens.streaming.replay import DELIVERED, Replay, catch_up


def publish_startup_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """Publish a request for each song in the startup file, and return the messages as read back from the topic."""
    store = Store(spark, data_dir, store_dir)
    topic = store.topic(REQUEST_TOPIC)
    sent = producers.request_startup_songs(
        store.source(schemas.STARTUP_SONGS), topic, pause_seconds
    )
    return topic.read().join(sent, "msg_seq").select("line_no", "msg_key", "msg_value")


def request_popular_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    wanted: int = SONGS_TO_REQUEST,
    seed: int = DEFAULT_SEED,
    stream_location: str | None = None,
) -> DataFrame:
    """Publish requests for a random sample of about ``wanted`` popular songs, to simulate realistic server traffic."""
    store = Store(spark, data_dir, store_dir)
    producer = producers.RequestProducer(store.topic(REQUEST_TOPIC, stream_location))
    popular = materialize(popularity.get_popular_songs(read_play_counts(store)))
    sampled = producer.send(
        sampling.about(popular, "song", wanted, seed, "n_popular"),
        "song",
        pause_seconds=0,
    )
    sent = producer.sent().join(sampled.withColumnRenamed("song", "msg_key"), "msg_key")
    return sent.select("msg_key", "msg_value", "plays", "n_popular")


def replay_csv_to_topic(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lines_per_batch: int = 0,
    interval_seconds: float = 0.0,
    stream_location: str | None = None,
) -> DataFrame:
    """Stream the pending CSV exports and publish each record's song, to load-test a topic's consumers.

    Lines are sent in file order, rate-limited to ``lines_per_batch`` every ``interval_seconds``; 0 means no limit.
    A rerun with the same store sends only the newly appended lines.
    """
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("song_replay")
    topic = store.topic(SONG_TOPIC, stream_location)
    exports = store.source(schemas.TRIPLET_LINES)
    replay = Replay(
        exports,
        work_dir / "replay",
        order="line_no",
        text_column="line_text",
        rows_per_file=lines_per_batch,
    )
    with running(
        producers.start_song_replay(
            replay.stream(), work_dir / "checkpoint", topic, interval_seconds
        )
    ) as query:
        replay.feed(query)
    return topic.read().select("msg_key", "msg_value")


def replay_profile_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """Publish the song of every record in the provider's archive, in file order and ``pause_seconds`` apart.

    A rerun with the same store sends only the newly appended lines, and fails if the archive's records have changed
    in any other way. Returns all messages published so far, each with its line number and run number.
    """
    store = Store(spark, data_dir, store_dir)
    return replay_profile(store, store.source(schemas.PROFILE_LINES), pause_seconds)


def replay_profile(
    store: Store,
    lines: DataFrame,
    pause_seconds: float = producers.REPLAY_PAUSE_SECONDS,
) -> DataFrame:
    """Like :func:`replay_profile_archive`, but replay any DataFrame of tab-separated lines."""
    work_dir = store.stream_folder("profile_replay")
    topic = FolderTopic(work_dir, SONG_TOPIC)
    journal = ParquetLog(work_dir, schemas.REPLAYED_LINES)
    records = ingest.filter_accepted(ingest.parse_profile(lines)).select(
        "line_no", *schemas.TRIPLET_FIELDS.fieldNames()
    )
    replay = Replay(records, work_dir / "replay", order="line_no", as_csv=True)
    sinks = {"checkpoint": work_dir / "checkpoint", "topic": topic, "journal": journal}
    replay.run(
        partial(
            producers.start_ordered_replay,
            **sinks,
            run_no=replay.n_intakes(),
            pause_seconds=pause_seconds,
        )
    )
    sent = (
        topic.read()
        .join(journal.read(), "msg_seq")
        .withColumnRenamed("msg_seq", "msg_no")
    )
    return sent.select("msg_no", "line_no", "run_no", "msg_key", "msg_value")


def replay_csv_as_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    stream_location: str | None = None,
) -> DataFrame:
    """Publish a song request for each record in the pending CSV exports, in file order, to load-test the server.

    Returns the messages as read back from the request topic.
    """
    store = Store(spark, data_dir, store_dir)
    producer = producers.RequestProducer(store.topic(REQUEST_TOPIC, stream_location))
    songs = producers.parse_exported_songs(store.source(schemas.TRIPLET_LINES))
    producer.send(songs.select("line_no", "song"), "line_no", pause_seconds=0)
    return producer.sent().select("msg_seq", "msg_key", "msg_value")


def monitor_topic_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    skip_backlog: bool = False,
) -> DataFrame:
    """Monitor the request stream, log each batch's size and first messages, and return each message with its batch.

    ``skip_backlog`` excludes the messages that arrived before the monitor first started.
    """
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("monitor")
    log = ParquetLog(work_dir, schemas.MONITORED_MESSAGES)
    replay = Replay(
        store.source(schemas.SONG_REQUESTS), work_dir / "replay", order="msg_seq"
    )
    messages = FolderTopic(work_dir / "replay", DELIVERED).stream(
        work_dir / "checkpoint", skip_backlog
    )
    with running(start_monitor(messages, work_dir / "checkpoint", log)) as query:
        replay.feed(query)
    return log.read()


def listens_to_triplets_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update a table of plays per user and song from the listening log stream."""
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("listen_counts")
    table = store.table(schemas.LISTEN_COUNTS)
    consumer = partial(
        counts.start_listen_counts, checkpoint=work_dir / "checkpoint", counts=table
    )
    catch_up(store.input_table(schemas.LISTENS), work_dir / "replay", consumer)
    return table.read()


def popular_songs_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the table of popular songs from a stream of play counts."""
    store = Store(spark, data_dir, store_dir)
    work_dir = store.stream_folder("popular_songs")
    table = store.folder_table(schemas.POPULAR_SONGS)
    consumer = partial(
        counts.start_popular_songs, checkpoint=work_dir / "checkpoint", popular=table
    )
    catch_up(store.input_table(schemas.TRIPLETS), work_dir / "replay", consumer)
    return table.read()
