"""Message topics backed by Kafka or a directory. Both expose ``msg_seq, msg_key, msg_value, arrived_at``."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.schemas import MESSAGE, TableSpec
from playlens.sources.folders import Folder
from playlens.sources.tables import ParquetLog

REQUEST_TOPIC = "requests"
RESULT_TOPIC = "recommendations"
SONG_TOPIC = "songs"

KAFKA_SCHEME = "kafka://"
KAFKA_PARTITION_BITS = 16
KAFKA_MESSAGES_PER_BATCH = 50_000_000


class Topic(Protocol):
    """Common producer and consumer interface for all topic backends."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish ``msg_seq, msg_key, msg_value`` rows as a batch identified by ``label``."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, checkpoint: Folder, skip_backlog: bool = False) -> DataFrame:
        """Stream the topic. ``skip_backlog`` skips messages that predate the first run with ``checkpoint``."""

    def last_seq(self) -> int | None:
        """Return the ``msg_seq`` that new messages must exceed, or None if there is no lower bound."""


def open_topic(spark: SparkSession, location: str, name: str) -> Topic:
    """Open the topic ``name`` in a directory, or at ``kafka://host:port[,host:port][/name-override]``."""
    if location.startswith(KAFKA_SCHEME):
        servers, _, name_override = location.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name_override or name)
    return FolderTopic(Folder(spark, location), name)


def get_next_seq(topic: Topic, if_empty: int = 0) -> int:
    """Return the next ``msg_seq`` for the topic."""
    last_seq = topic.last_seq()
    return if_empty if last_seq is None else last_seq + 1


class FolderTopic:
    """A topic backed by a directory of Parquet batches. Publishing a batch is atomic and idempotent."""

    def __init__(self, parent: Folder, name: str) -> None:
        self._log = ParquetLog(parent, TableSpec(name, MESSAGE))
        self.folder = self._log.folder
        self._last_seq: int | None = None
        self._scanned: set[str] = set()

    def publish(self, messages: DataFrame, label: str) -> None:
        self._log.append(
            messages.withColumn("arrived_at", F.current_timestamp()), label
        )

    def read(self) -> DataFrame:
        return self._log.read()

    def stream(self, checkpoint: Folder, skip_backlog: bool = False) -> DataFrame:
        reader = self.folder.spark.readStream.schema(MESSAGE)
        messages = reader.parquet(self.folder.create().path, recursiveFileLookup=True)
        if not skip_backlog:
            return messages
        start_seq = checkpoint.pinned(
            "first_wanted", lambda: get_next_seq(self, if_empty=-(2**63))
        )
        return messages.filter(F.col("msg_seq") >= start_seq)

    def last_seq(self) -> int | None:
        """Return the highest ``msg_seq``, scanning only the batches added since the last call."""
        new_labels = set(self.folder.children()) - self._scanned
        if new_labels:
            max_seq = F.greatest(F.max("msg_seq"), F.lit(self._last_seq))
            self._last_seq = self._log.read(*new_labels).agg(max_seq).first()[0]
            self._scanned |= new_labels
        return self._last_seq


class KafkaTopic:
    """A Kafka topic. Requires ``spark-sql-kafka`` on the classpath.

    ``msg_seq`` is derived from the offset and partition, so it is unique and ordered within each partition. Offsets
    are not comparable across partitions, so ``msg_order`` orders messages by timestamp, partition and offset. Set the
    topic's ``message.timestamp.type`` to ``LogAppendTime`` so that the broker assigns timestamps. Delivery is
    at-least-once: a retried batch may be sent twice.
    """

    def __init__(self, spark: SparkSession, servers: str, name: str) -> None:
        self.spark, self.name = spark, name
        self._options = {"format": "kafka", "kafka.bootstrap.servers": servers}

    def publish(self, messages: DataFrame, label: str) -> None:
        _to_kafka_records(messages).write.save(**self._options, topic=self.name)

    def read(self) -> DataFrame:
        return _from_kafka_records(
            self.spark.read.load(**self._options, subscribe=self.name)
        )

    def stream(self, checkpoint: Folder, skip_backlog: bool = False) -> DataFrame:
        records = self.spark.readStream.load(
            **self._options,
            subscribe=self.name,
            startingOffsets="latest" if skip_backlog else "earliest",
            maxOffsetsPerTrigger=KAFKA_MESSAGES_PER_BATCH,
        )
        return _from_kafka_records(records)

    def last_seq(self) -> None:
        return None


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, storing the producer's ``msg_seq`` in a header for duplicate detection."""
    header = F.struct(
        F.lit("msg_seq").alias("key"),
        F.col("msg_seq").cast("string").cast("binary").alias("value"),
    )
    return messages.sortWithinPartitions("msg_seq").select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(header).alias("headers"),
    )


def _from_kafka_records(records: DataFrame) -> DataFrame:
    sort_key = F.format_string(
        "%d%05d%019d",
        F.greatest(F.unix_millis("timestamp"), F.lit(0)),
        "partition",
        "offset",
    )
    return records.select(
        (F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "msg_seq"
        ),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("arrived_at"),
        sort_key.cast("decimal(38, 0)").alias("msg_order"),
    )
