"""Stateful filtering of late requests in a stream.

Grouping raw requests by requester in a stateful operator would send all messages for a hot key
through one task, so only per-task pre-aggregates are grouped. Spark's state store holds one small entry per
requester, so a batch's cost scales with the keys it updates. For each returning requester, a row with the
previous state is added to the batch. The requests themselves bypass the stateful operator and are checked by
the batch filter, which distributes a hot key across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playlens.operators import gate
from playlens.session import cached
from playlens.sources.folders import Folder
from playlens.sources.tables import ParquetLog
from playlens.streaming.batches import MicroBatch, BatchHandler, start_stream

_SESSION_COLUMNS = ["requester", "first_micros", "last_micros", "sent_epoch"]
_STATE_COLUMNS = ["sent_epoch", "last_micros"]
_KEYED_STATE_COLUMNS = ["requester", *_STATE_COLUMNS]


def start_gate(
    messages: DataFrame,
    checkpoint: Folder,
    on_passed: BatchHandler,
    *,
    quarantine: ParquetLog | None = None,
    forget_after: timedelta | None = None,
    interval_seconds: float = 0.0,
) -> StreamingQuery:
    """Decode a message stream and call ``on_passed`` with each batch's on-time requests.

    Malformed messages are written to ``quarantine``, if provided. If ``forget_after`` is set, a
    requester's state expires once they have been idle for longer than that, measured in broker time.
    """
    requests = gate.decode(messages)
    requests_with_state = requests.unionByName(
        _get_previous_state(requests, forget_after), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            on_passed(gate.filter_on_time_requests(batch_df, forget_after), batch)
            malformed_df = batch_df.where("NOT is_valid")
            if quarantine is not None and not malformed_df.isEmpty():
                quarantine.append(malformed_df, batch.label)

    return start_stream(
        requests_with_state,
        checkpoint,
        process_batch,
        interval_seconds=interval_seconds,
    )


def _get_previous_state(
    requests: DataFrame, forget_after: timedelta | None
) -> DataFrame:
    """Return each returning requester's maximum send time and last arrival time before the current batch."""
    request_times = requests.where("is_valid").select(
        F.col("requester").cast("bigint"),
        (F.lit(0) if forget_after is None else gate.arrival_period(forget_after)).alias(
            "period"
        ),
        F.unix_micros("arrived_at").alias("micros"),
        "sent_epoch",
    )
    sessions = request_times.mapInArrow(_pre_aggregate, _schema(_SESSION_COLUMNS))
    idle_micros = None
    timeout = GroupStateTimeout.NoTimeout
    if forget_after is not None:
        idle_micros = gate.micros(forget_after)
        timeout = GroupStateTimeout.EventTimeTimeout
        sessions = sessions.withColumn(
            "last_arrival", F.timestamp_micros("last_micros")
        )
        sessions = sessions.withWatermark("last_arrival", f"{idle_micros} microseconds")
    previous_state = sessions.groupBy("requester").applyInPandasWithState(
        partial(_recall, idle_micros=idle_micros),
        outputStructType=_schema(_KEYED_STATE_COLUMNS),
        stateStructType=_schema(_STATE_COLUMNS),
        outputMode="append",
        timeoutConf=timeout,
    )
    arrived_at = F.timestamp_micros("last_micros").alias("arrived_at")
    return previous_state.select(
        F.col("requester").cast("int"), "sent_epoch", arrived_at
    )


def _pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate in Arrow before the shuffle, since a streaming ``groupBy`` cannot feed the stateful operator."""
    for batch in batches:
        groups = pa.table(batch).group_by(["requester", "period"], use_threads=False)
        summary = groups.aggregate(
            [("micros", "min"), ("micros", "max"), ("sent_epoch", "max")]
        )
        summary = summary.select(
            ["requester", "micros_min", "micros_max", "sent_epoch_max"]
        )
        yield from summary.rename_columns(_SESSION_COLUMNS).to_batches()


def _recall(
    key: tuple[int],
    parts: Iterable[pd.DataFrame],
    state: GroupState,
    idle_micros: int | None,
) -> Iterator[pd.DataFrame]:
    """Emit a requester's previous state, if any, then update ``state`` with the sessions in ``parts``."""
    if state.hasTimedOut:
        state.remove()
        return
    sessions = [
        session
        for pdf in parts
        for session in zip(*(pdf[name].tolist() for name in _SESSION_COLUMNS[1:]))
    ]
    if state.exists:
        max_sent_epoch, last_seen = state.get
        yield pd.DataFrame(
            np.array([[*key, max_sent_epoch, last_seen]]), columns=_KEYED_STATE_COLUMNS
        )
        sessions.append((last_seen, last_seen, max_sent_epoch))

    _, last_seen, max_sent_epoch = min(sessions)
    for session_start, session_end, sent_epoch in sorted(sessions):
        is_expired = idle_micros is not None and session_start - last_seen > idle_micros
        max_sent_epoch = sent_epoch if is_expired else max(max_sent_epoch, sent_epoch)
        last_seen = max(last_seen, session_end)
    state.update((max_sent_epoch, last_seen))
    if idle_micros is not None:
        state.setTimeoutTimestamp(
            max((last_seen + idle_micros) // 1000, state.getCurrentWatermarkMs()) + 1
        )


def _schema(column_names: list[str]) -> str:
    return ", ".join(f"{name} bigint" for name in column_names)
