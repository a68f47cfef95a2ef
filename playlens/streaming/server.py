"""Micro-batch handlers for the requests that the server accepts.

Each public function returns a handler for :func:`playlens.streaming.gate.start_gate`. Writes to logs, folder
topics and the history are idempotent, so retrying a failed batch has the same effect as running it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.messages import format_song_list
from playlens.operators import skew
from playlens.operators.model import RANK, filter_servable
from playlens.operators.related import RelatedSongsIndex
from playlens.session import cached
from playlens.sources.tables import ParquetLog, Table
from playlens.sources.topics import Topic
from playlens.streaming.batches import MicroBatch, BatchHandler

FROM_MODEL, FROM_HISTORY = "model", "history"


class LiveModel:
    """Serve answers from the current model table, rebuilding the index only when the table changes.

    ``rank`` returns the table's current number of factors. ``version`` is the table version last used for serving.
    """

    def __init__(self, table: Table, rank: Callable[[], int] = lambda: RANK) -> None:
        self._table, self._rank = table, rank
        self.version: object = None
        self._related: RelatedSongsIndex | None = None

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one ``song, songs`` row for each distinct requested song that exists in the model."""
        version = self._table.version()
        if self._related is None or version != self.version:
            self._related, self.version = (
                RelatedSongsIndex(filter_servable(self._table.read(), self._rank())),
                version,
            )
        return self._related.answers(requests)


def log_requests(log: ParquetLog) -> BatchHandler:
    """Append the requests to a log without answering them."""
    return lambda requests, batch: log.append(requests, batch.label)


def update_history(
    model: LiveModel, history: Table, results: Topic | None = None
) -> BatchHandler:
    """Upsert each answer into the history by song, and publish it to ``results`` if given."""
    if results is None:
        return lambda requests, batch: history.upsert(model.answers(requests))

    def process_batch(requests: DataFrame, batch: MicroBatch) -> None:
        with cached(model.answers(requests)) as answers:
            history.upsert(answers)
            results.publish(_to_result_messages(requests, answers), batch.label)

    return process_batch


def log_answers(model: LiveModel, log: ParquetLog) -> BatchHandler:
    """Append one answer per request to a log."""

    def process_batch(requests: DataFrame, batch: MicroBatch) -> None:
        answered_requests = _with_answers(requests, model.answers(requests))
        log.append(
            answered_requests.withColumn("answered_from", F.lit(FROM_MODEL)),
            batch.label,
        )

    return process_batch


def publish_answers(model: LiveModel, results: Topic) -> BatchHandler:
    """Publish one message per request, with the song as the key and its related songs as the value."""
    return lambda requests, batch: results.publish(
        _to_result_messages(requests, model.answers(requests)), batch.label
    )


def answer_with_history_cache(
    model: LiveModel, history: Table, log: ParquetLog
) -> BatchHandler:
    """Use the history as a cache, computing and storing answers only for cache misses.

    The first request for a new song is attributed to the model, later ones to the history. The log
    is written first and the history is upserted from it, so that a retry cannot mistake its own partial
    output for a cache hit.
    """

    def process_batch(requests: DataFrame, batch: MicroBatch) -> None:
        history_df = history.read()
        with cached(requests):
            requested_songs = requests.groupBy("song").agg(
                F.min("msg_seq").alias("first_request")
            )
            cache_misses = requested_songs.join(history_df, "song", "left_anti")
            new_answers = cache_misses.join(model.answers(cache_misses), "song")
            answers = new_answers.unionByName(
                history_df.join(requested_songs, "song", "left_semi"),
                allowMissingColumns=True,
            )
            answered_from = F.when(
                F.col("msg_seq") == F.col("first_request"), FROM_MODEL
            ).otherwise(FROM_HISTORY)
            log.append(
                _with_answers(requests, answers).withColumn(
                    "answered_from", answered_from
                ),
                batch.label,
            )
        history.upsert(
            log.read(batch.label).filter(F.col("answered_from") == FROM_MODEL)
        )

    return process_batch


def _with_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    return skew.join_lookup_tables(requests, "msg_seq", {"song": answers})


def _to_result_messages(requests: DataFrame, answers: DataFrame) -> DataFrame:
    payloads = answers.select(
        "song", format_song_list(F.col("songs")).alias("msg_value")
    )
    return _with_answers(requests, payloads).withColumnRenamed("song", "msg_key")
