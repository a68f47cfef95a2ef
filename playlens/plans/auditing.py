"""Batch jobs on the archived request log, for audits and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.messages import format_report
from playlens.operators import gate, skew
from playlens.operators.related import RelatedSongsIndex
from playlens.plans.inputs import requests, read_song_model
from playlens.session import materialize_as_parquet
from playlens.sources.files import write_paragraphs
from playlens.sources.store import Store


def decode_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse each request message into song, timestamp and requester, and flag malformed messages."""
    return requests(Store(spark, data_dir, store_dir)).select(
        "msg_seq", "song", "sent_epoch", "requester", "is_valid"
    )


def gate_requests_batch(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the requests the server would accept: those no older than any prior request from the same requester."""
    return gate.filter_on_time_requests(requests(Store(spark, data_dir, store_dir)))


def request_outcomes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count late, unknown-song and served requests per requester, to identify misbehaving clients."""
    store = Store(spark, data_dir, store_dir)
    return gate.count_request_outcomes(requests(store), read_song_model(store))


def latest_request_per_song(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest served request for each song, which is the one that last wrote its history entry."""
    store = Store(spark, data_dir, store_dir)
    return gate.get_latest_served(requests(store), read_song_model(store))


def recommendation_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a human-readable report of the recommendations for all accepted requests, in arrival order.

    Returns the report paragraph for each accepted request, which is empty if its song is not in the model.
    """
    store = Store(spark, data_dir, store_dir)
    accepted = materialize_as_parquet(
        gate.filter_on_time_requests(requests(store)).select("msg_seq", "song")
    )
    recommendations = materialize_as_parquet(
        RelatedSongsIndex(read_song_model(store)).answers(accepted)
    )
    responses = skew.join_lookup_tables(
        accepted, "msg_seq", {"song": recommendations}, "left"
    )
    report = format_report(F.col("song"), F.col("songs")).alias("report")
    write_paragraphs(
        responses.filter("songs IS NOT NULL").orderBy("msg_seq").select(report),
        store.root / "report",
    )
    return responses.select("msg_seq", report)
