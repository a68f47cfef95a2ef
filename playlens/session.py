"""Spark session setup and helpers for parallelism, size estimates, materialization and shared scratch storage."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.sources.folders import Folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings only affect performance and cleanup; job results do not depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("playlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def log_to_console() -> None:
    """Send job logs, such as counters and training progress, to the console."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playlens").setLevel(logging.INFO)


def parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of the default parallelism and the configured shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. Does not trigger a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="playlens-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_temporary_root.get() or get_shared_root(spark).rstrip('/')}/playlens-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context under a temporary directory that is deleted on exit."""
    with Folder(spark, get_shared_root(spark)).temporary("playlens-") as temp_dir:
        token = _temporary_root.set(temp_dir.path)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, which truncates lineage and survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(observation, F.count("*").alias("n_rows"))
    )
    return checkpointed_df, observation.get["n_rows"]


def materialize_as_parquet(
    rows: DataFrame, read_schema: StructType | None = None
) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, which is slower to write and gives Spark accurate size statistics."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(read_schema or rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files right after each write in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_and_release_shuffle(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize_as_parquet`, but also delete the upstream shuffle files immediately."""
    with releasing_shuffles(rows.sparkSession):
        return materialize_as_parquet(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within this context. Lineage is preserved, so executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def parked(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but populate the cache eagerly and delete the upstream shuffle files after unpersisting."""
    with cached(rows):
        lineage_rdd = rows.select(F.lit(0)).rdd
        lineage_rdd.count()
        yield rows
    lineage_rdd.cleanShuffleDependencies()
