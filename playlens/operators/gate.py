"""Decode song requests and filter out late ones.

A request is late if an earlier message from the same requester has a later event time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.messages import parse_requester, parse_sent_epoch
from playlens.operators import skew
from playlens.operators.ordering import window_boundaries, with_running_max
from playlens.schemas import PASSED_REQUESTS


def decode(messages: DataFrame) -> DataFrame:
    """Add ``song, requester, sent_epoch, is_valid`` to messages. Supports batch and streaming DataFrames."""
    value = F.col("msg_value")
    is_valid = F.col("requester").isNotNull()
    parsed = messages.withColumns(
        {"song": F.col("msg_key"), "requester": parse_requester(value)}
    )
    return parsed.withColumns(
        {"sent_epoch": F.when(is_valid, parse_sent_epoch(value)), "is_valid": is_valid}
    )


def mark_late(requests: DataFrame, forget_after: timedelta | None = None) -> DataFrame:
    """Return the valid decoded requests with an ``is_late`` flag.

    If ``forget_after`` is set, a requester's state resets after a longer gap between arrivals.
    A row with a null ``msg_seq`` represents the requester's prior state: it can make requests late
    but is not returned. Requests are ordered by ``msg_order`` if that column exists, otherwise by ``msg_seq``.
    """
    valid = requests.filter("requester IS NOT NULL")
    keys = ["requester"]
    if forget_after is not None:
        valid = _sessionize(valid, forget_after)
        keys = ["requester", "visit"]
    order = "msg_order" if "msg_order" in requests.columns else "msg_seq"
    with_latest = with_running_max(
        valid,
        keys,
        order,
        window_boundaries(requests, order),
        "sent_epoch",
        "latest_epoch",
    )
    is_late = F.col("sent_epoch") < F.col("latest_epoch")
    return with_latest.filter("msg_seq IS NOT NULL").select(
        *requests.columns, is_late.alias("is_late")
    )


def filter_on_time_requests(
    requests: DataFrame, forget_after: timedelta | None = None
) -> DataFrame:
    """Return ``msg_seq, song, requester, sent_epoch`` for decoded requests that are valid and not late."""
    return (
        mark_late(requests, forget_after)
        .filter("NOT is_late")
        .select(PASSED_REQUESTS.schema.fieldNames())
    )


def count_request_outcomes(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Count late, unknown-song and served requests per requester."""
    model_songs = model.select("song", F.lit(True).alias("is_known"))
    flagged = skew.join_lookup_tables(
        mark_late(requests), "msg_seq", {"song": model_songs}, "left", like=requests
    )
    is_late = F.col("is_late")
    is_known = F.col("is_known").isNotNull()
    return flagged.groupBy("requester").agg(
        F.count_if(is_late).alias("n_late"),
        F.count_if(~is_late & ~is_known).alias("n_unknown"),
        F.count_if(~is_late & is_known).alias("n_served"),
        F.max("sent_epoch").alias("last_epoch"),
    )


def get_latest_served(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Return the latest served request and the served count per song, limited to songs in the model."""
    latest_cols = [
        F.max_by(name, "msg_seq").alias(name) for name in ("requester", "sent_epoch")
    ]
    per_song = filter_on_time_requests(requests).groupBy("song")
    summary = per_song.agg(
        F.max("msg_seq").alias("msg_seq"), *latest_cols, F.count("*").alias("n_served")
    )
    return summary.join(model, "song", "left_semi")


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def arrival_period(forget_after: timedelta) -> Column:
    """Bucket arrival times into periods short enough that a session cannot time out within one."""
    return F.expr(f"unix_micros(arrived_at) div {max(micros(forget_after) // 2, 1)}L")


def _sessionize(requests: DataFrame, forget_after: timedelta) -> DataFrame:
    """Add a per-requester session number, ``visit``. The window processes one row per period, not per message."""
    arrival = F.unix_micros("arrived_at")
    bucketed = requests.withColumn(
        "spell", F.struct("requester", arrival_period(forget_after).alias("period"))
    )
    window = Window.partitionBy("spell.requester").orderBy("spell.period")
    is_new_session = F.col("first") - F.lag("last").over(window) > micros(forget_after)
    sessions = (
        bucketed.groupBy("spell")
        .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
        .withColumn("after_pause", is_new_session)
        .select("spell", F.count_if("after_pause").over(window).alias("visit"))
    )
    return skew.join_lookup_tables(bucketed, "msg_seq", {"spell": sessions}).drop(
        "spell"
    )
