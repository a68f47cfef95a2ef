"""Utilities for monitoring message streams."""

from __future__ import annotations

import logging
import threading
import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.sources.folders import Folder
from playlens.sources.tables import ParquetLog
from playlens.sources.topics import Topic
from playlens.streaming.batches import MicroBatch, running, start_stream

logger = logging.getLogger(__name__)

MESSAGES_SHOWN = 10
POLL_SECONDS = 0.2


def start_monitor(
    messages: DataFrame,
    checkpoint: Folder,
    log: ParquetLog | None = None,
    interval_seconds: float = 0.0,
) -> StreamingQuery:
    """Log each batch's row count and first messages, and append its rows with batch metadata to ``log``, if given."""
    return start_stream(
        messages,
        checkpoint,
        partial(_report_batch, log=log),
        interval_seconds=interval_seconds,
    )


def drain(topic: Topic, checkpoint: Folder, log: ParquetLog) -> DataFrame:
    """Consume all available messages in ``topic`` since ``checkpoint`` into ``log``, stop, and return the log."""
    query = start_stream(
        topic.stream(checkpoint),
        checkpoint,
        lambda rows, batch: log.append(rows, batch.label),
    )
    with running(query):
        query.processAllAvailable()
    return log.read()


class FirstBatchListener:
    """A listener that starts immediately and logs and records only the first non-empty batch."""

    def __init__(
        self, messages: DataFrame, checkpoint: Folder, log: ParquetLog | None = None
    ) -> None:
        self._arrived = threading.Event()

        def process_batch(rows: DataFrame, batch: MicroBatch) -> None:
            if not self._arrived.is_set() and _report_batch(rows, batch, log):
                self._arrived.set()

        self.query = start_stream(
            messages, checkpoint, process_batch, interval_seconds=POLL_SECONDS
        )

    def has_heard(self) -> bool:
        """Return whether a non-empty batch has arrived, processing available messages first if needed."""
        if not self._arrived.is_set():
            self.query.processAllAvailable()
        return self._arrived.is_set()

    def wait(self, timeout_seconds: float = float("inf")) -> bool:
        """Block until the first non-empty batch or the timeout, stop the query, and return whether one arrived."""
        deadline = time.monotonic() + timeout_seconds
        with running(self.query):
            while (
                self.query.isActive
                and not self._arrived.is_set()
                and time.monotonic() < deadline
            ):
                self._arrived.wait(POLL_SECONDS)
            return self.has_heard()


def _report_batch(rows: DataFrame, batch: MicroBatch, log: ParquetLog | None) -> int:
    n_rows = rows.count()
    logger.info("batch %d: %d messages", batch.number, n_rows)
    for message in rows.orderBy("msg_seq").take(MESSAGES_SHOWN):
        logger.info("  %r: %r", message.msg_key, message.msg_value)
    if log is not None:
        metadata_cols = {
            "batch_no": F.lit(batch.number).cast("bigint"),
            "batch_rows": F.lit(n_rows).cast("bigint"),
        }
        log.append(rows.withColumns(metadata_cols), batch.label)
    return n_rows
