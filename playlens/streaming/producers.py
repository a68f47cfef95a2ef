"""Producers that publish song requests and replay exports as messages."""

from __future__ import annotations

import secrets
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.functions.messages import encode_request, parse_requester
from playlens.functions.text import strip_blanks
from playlens.operators import ingest
from playlens.operators.ordering import number_rows
from playlens.session import cached
from playlens.sources.folders import Folder
from playlens.sources.tables import ParquetLog
from playlens.sources.topics import FolderTopic, Topic, get_next_seq
from playlens.streaming.batches import MicroBatch, start_stream

REQUEST_PAUSE_SECONDS = 3.0
REPLAY_PAUSE_SECONDS = 2.5
REPLAY_KEY = "key"


class RequestProducer:
    """Publishes song requests for a single requester ID with non-decreasing timestamps."""

    def __init__(self, topic: Topic, requester: int | None = None) -> None:
        self.topic = topic
        self.requester = (
            secrets.randbits(32) - 2**31 if requester is None else requester
        )
        self._last_epoch = 0

    def send(
        self,
        songs: DataFrame,
        order_col: str,
        pause_seconds: float = REQUEST_PAUSE_SECONDS,
    ) -> DataFrame:
        """Request each row's ``song`` in ``order_col`` order and return the rows with their assigned ``msg_seq``.

        With a pause, requests are sent one at a time to simulate user clicks; otherwise in one parallel write.
        """
        start_seq = get_next_seq(self.topic)
        numbered_df = number_rows(songs, [order_col], "msg_seq", start=start_seq)
        if not pause_seconds:
            self._publish(numbered_df)
            return numbered_df
        for msg_seq in range(start_seq, start_seq + numbered_df.count()):
            if msg_seq > start_seq:
                time.sleep(pause_seconds)
            self._publish(numbered_df.filter(F.col("msg_seq") == msg_seq))
        return numbered_df

    def sent(self) -> DataFrame:
        """Read this producer's messages back from the topic."""
        return self.topic.read().filter(
            parse_requester(F.col("msg_value")) == self.requester
        )

    def _publish(self, songs: DataFrame) -> None:
        self._last_epoch = max(self._last_epoch, int(time.time()))
        value = encode_request(F.lit(self._last_epoch), F.lit(self.requester))
        messages = songs.select(
            "msg_seq", F.col("song").alias("msg_key"), value.alias("msg_value")
        )
        self.topic.publish(messages, uuid.uuid4().hex)


def request_startup_songs(
    lines: DataFrame, topic: Topic, pause_seconds: float = REQUEST_PAUSE_SECONDS
) -> DataFrame:
    """Publish a song request for each non-empty line of the startup file, in file order."""
    return RequestProducer(topic).send(
        lines.filter("song != ''"), "line_no", pause_seconds
    )


def parse_exported_songs(lines: DataFrame) -> DataFrame:
    """Return the valid CSV lines, each with its trimmed ``song``. Supports batch and streaming input."""
    records = ingest.filter_accepted(ingest.parse_triplet_csv(lines))
    return records.select(*lines.columns, strip_blanks(F.col("song")).alias("song"))


def start_song_replay(
    lines: DataFrame, checkpoint: Folder, topic: Topic, interval_seconds: float = 0.0
) -> StreamingQuery:
    """Publish the song of every record in a stream of CSV lines, at most one batch per trigger interval."""
    messages = parse_exported_songs(lines).select(
        F.lit(REPLAY_KEY).alias("msg_key"), F.col("song").alias("msg_value")
    )

    def publish_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        topic.publish(
            batch_df.withColumn(
                "msg_seq", F.monotonically_increasing_id() + get_next_seq(topic)
            ),
            batch.label,
        )

    return start_stream(
        messages, checkpoint, publish_batch, interval_seconds=interval_seconds
    )


def start_ordered_replay(
    records: DataFrame,
    checkpoint: Folder,
    topic: FolderTopic,
    journal: ParquetLog,
    run_no: int,
    pause_seconds: float = REPLAY_PAUSE_SECONDS,
) -> StreamingQuery:
    """Publish each streamed record's trimmed ``song`` in ``line_no`` order, numbered consecutively from 1.

    With a pause, messages are sent one at a time; otherwise each batch is one parallel write. ``journal`` acts as a
    write-ahead log, so a retry publishes only the unsent messages, with their original sequence numbers.
    """

    def publish_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        songs = batch_df.select(
            "line_no",
            F.lit(run_no).alias("run_no"),
            strip_blanks(F.col("song")).alias("song"),
        )
        start_seq = get_next_seq(topic, if_empty=1)
        with cached(songs.fillna({"song": ""})) as filled_df:
            journal.append(
                number_rows(filled_df, ["line_no"], "msg_seq", start=start_seq),
                batch.label,
            )
        unsent_df = journal.read(batch.label).filter(F.col("msg_seq") >= start_seq)
        messages = unsent_df.select(
            "msg_seq",
            F.lit(REPLAY_KEY).alias("msg_key"),
            F.col("song").alias("msg_value"),
        )
        if not pause_seconds:
            topic.publish(messages, batch.label)
            return
        for msg_seq in range(start_seq, start_seq + messages.count()):
            if msg_seq > 1:
                time.sleep(pause_seconds)
            topic.publish(
                messages.filter(F.col("msg_seq") == msg_seq),
                f"{batch.label}-{msg_seq:019d}",
            )

    return start_stream(records, checkpoint, publish_batch)
