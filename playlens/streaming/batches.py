"""Helpers for processing streaming micro-batches with the batch DataFrame API."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlens.session import parallelism
from playlens.sources.folders import Folder

# Defaults, applied unless set in the session. State grows with the data, so it is stored off-heap, and
# expired state is evicted by the next batch with data instead of by a separate no-data batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Trigger interval for long-running streams.
LIVE_INTERVAL_SECONDS = 1.0


class MicroBatch(NamedTuple):
    """Micro-batch metadata. ``label`` is unique to the batch and stable across retries."""

    number: int
    label: str


BatchHandler = Callable[[DataFrame, MicroBatch], None]


def start_stream(
    stream_df: DataFrame,
    checkpoint: Folder,
    batch_handler: BatchHandler,
    output_mode: str = "append",
    interval_seconds: float = 0.0,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, resuming from ``checkpoint``.

    Spark disables adaptive query execution, including skew join handling, in a stateful stream's own
    session. Each batch is therefore passed to the caller's session through a global temp view.
    """
    spark = stream_df.sparkSession
    view_name = f"playlens_batch_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_df.createOrReplaceGlobalTempView(view_name)
        try:
            batch_handler(
                spark.table(f"{database}.{view_name}"),
                MicroBatch(batch_id, f"{query_id}-{batch_id:010d}"),
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.trigger(
        processingTime=f"{round(interval_seconds * 1000)} milliseconds"
    )
    with _temporary_conf_defaults(
        spark,
        {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(parallelism(spark))},
    ):
        return writer.start(checkpointLocation=checkpoint.path)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query`` and stop it on exit, even if an exception is raised."""
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
