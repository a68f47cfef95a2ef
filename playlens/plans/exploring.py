"""Jobs that inspect and search the stored play counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import triplets
from playlens.plans.inputs import read_play_counts
from playlens.schemas import FREQUENT_TRIPLETS
from playlens.sources.store import Store

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 100


def explore_triplets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Profile the play counts, returning the row count, the first record and the number of frequent records.

    Also logs the schema and a preview of frequent records.
    """
    play_counts = read_play_counts(Store(spark, data_dir, store_dir))
    logger.info("schema: %s", play_counts.schema.simpleString())
    for record in triplets.frequent(play_counts).take(PREVIEW_ROWS):
        logger.info("frequent: %s", record.asDict())
    return triplets.summarize_triplets(play_counts)


def save_frequent_triplets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    more_than: int = triplets.FREQUENT_PLAYS,
) -> DataFrame:
    """Save frequently played records to a separate table. Records are upserted by ID, so reruns are idempotent."""
    store = Store(spark, data_dir, store_dir)
    target = store.table(FREQUENT_TRIPLETS)
    target.upsert(triplets.frequent(read_play_counts(store), more_than))
    return target.read()


def search_triplets_by_song(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pattern: str = "velvo tarn",
) -> DataFrame:
    """Find the records whose artist or track matches a case-insensitive regex, ranked by descending play count."""
    return triplets.search(read_play_counts(Store(spark, data_dir, store_dir)), pattern)


def triplet_domain_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute exact counts of records, distinct users and distinct songs, for sizing a model."""
    return triplets.compute_domain_counts(
        read_play_counts(Store(spark, data_dir, store_dir))
    )


def triplet_domain_counts_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count records and estimate distinct users and songs, in one scan and without shuffling keys."""
    return triplets.estimate_domain_counts(
        read_play_counts(Store(spark, data_dir, store_dir))
    )


def top_three_triplets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the top three records in descending lexicographic order, as a deterministic spot check."""
    return triplets.get_top_triplets(
        read_play_counts(Store(spark, data_dir, store_dir)), 3
    )
