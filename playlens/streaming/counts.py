"""Streaming play count aggregations.

Spark's state store holds the running totals and each batch upserts those that changed. The totals are
absolute values, so retrying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.operators.listens import count_plays
from playlens.operators.popularity import POPULAR_PLAYS
from playlens.operators.triplets import plays
from playlens.sources.folders import Folder
from playlens.sources.tables import ParquetTable, Table
from playlens.streaming.batches import MicroBatch, start_stream


def start_listen_counts(
    listens: DataFrame, checkpoint: Folder, counts: Table
) -> StreamingQuery:
    """Maintain the number of listens per user and song in ``counts``. Late events are always counted."""
    return start_stream(
        count_plays(listens),
        checkpoint,
        lambda updates_df, batch: counts.upsert(updates_df),
        "update",
    )


def start_popular_songs(
    triplets: DataFrame,
    checkpoint: Folder,
    popular: ParquetTable,
    more_than: int = POPULAR_PLAYS,
) -> StreamingQuery:
    """Maintain the ``popular`` table of songs whose play count exceeds ``more_than``.

    Negative counts can remove a song from the table. Long-tail songs, whose positive counts alone
    never exceeded the threshold, are not written at all.
    """
    totals = (
        triplets.select("song", plays().alias("counted"))
        .filter("song IS NOT NULL AND counted IS NOT NULL")
        .groupBy("song")
        .agg(
            F.sum("counted").alias("plays"),
            F.sum(F.greatest("counted", F.lit(0))).alias("gains"),
        )
    )

    def upsert_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        popular.upsert(
            updates_df.filter(F.col("gains") > more_than),
            delete_when=F.col("plays") <= more_than,
        )

    return start_stream(totals, checkpoint, upsert_batch, "update")
