"""Three strategies for co-locating queries and songs in blocks of bounded size.

Each returns the ``matches`` of every ``query, vectors`` row among the songs searched. Hot cells are replicated
to mitigate skew, and each replica, called a *lane*, handles a subset of the cell's queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playlens.operators.neighbours.block import MATCHES_SCHEMA, find_top_matches
from playlens.operators.neighbours.cells import CellPartitioning
from playlens.operators.neighbours.measures import Measure
from playlens.operators.skew import broadcast_if_small
from playlens.session import parallelism

QUERIES_PER_LANE = 8192

# A single cell is also replicated to increase parallelism, as long as each lane has about this many pairs to rank.
MIN_PAIRS_PER_LANE = 2**25

# Maximum number of replicas of a cell to create without repartitioning it first.
_LANES_PER_REPLICATION_TASK = 8


def search_cells(
    queries: DataFrame, cells: CellPartitioning, measure: Measure, k: int
) -> DataFrame:
    """Search the ``cell`` assigned to each query. Cells with no queries are not shuffled."""
    lane_counts = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / QUERIES_PER_LANE).alias("lanes")
    )
    lane_counts = broadcast_if_small(lane_counts, cells.n_cells)
    return _rank_lanes(
        queries.join(lane_counts, "cell"),
        _repartition_for_replication(cells.songs.join(lane_counts, "cell")),
        measure,
        k,
    )


def search_single_cell(
    queries: DataFrame,
    max_queries: int,
    songs: DataFrame,
    max_songs: int,
    measure: Measure,
    k: int,
) -> DataFrame:
    """Search the same small set of ``songs`` for every query."""
    n_tasks = parallelism(songs.sparkSession)
    n_active_tasks = min(n_tasks, max_queries * max_songs // MIN_PAIRS_PER_LANE + 1)
    n_lanes = max(math.ceil(max_queries / QUERIES_PER_LANE), n_active_tasks)
    routing_cols = {"cell": F.lit(0).cast("bigint"), "lanes": F.lit(n_lanes)}
    songs = (
        _repartition_for_replication(songs)
        if n_lanes > _LANES_PER_REPLICATION_TASK
        else songs
    )
    return _rank_lanes(
        queries.withColumns(routing_cols), songs.withColumns(routing_cols), measure, k
    )


def search_by_broadcast(
    queries: pa.Table, songs: DataFrame, measure: Measure, k: int
) -> DataFrame:
    """Send a small query table to every task that scans ``songs``. Return one row per query and batch of songs."""

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _with_matches(
                queries, pa.table(batch), measure, k, ["query"]
            ).to_batches()

    return songs.mapInArrow(rank_batches, f"query string, matches {MATCHES_SCHEMA}")


def _repartition_for_replication(songs: DataFrame) -> DataFrame:
    """Repartition by song so that a single task does not have to create all replicas of a cell."""
    return songs.repartition(parallelism(songs.sparkSession), "song")


def _rank_lanes(
    queries: DataFrame, songs: DataFrame, measure: Measure, k: int
) -> DataFrame:
    """Hash each ``cell``'s queries across its ``lanes``, replicate its songs to every lane, and rank within each."""
    passthrough = queries.drop("cell", "lanes", "excluded", "to_beat")
    passthrough_cols = passthrough.columns
    schema = passthrough.withColumn("matches", F.lit(None).cast(MATCHES_SCHEMA)).schema

    def rank_block(query_block: pa.Table, song_block: pa.Table) -> pa.Table:
        return _with_matches(query_block, song_block, measure, k, passthrough_cols)

    query_groups = _group_into_blocks(queries, F.pmod(F.xxhash64("query"), "lanes"))
    # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
    song_groups = _group_into_blocks(
        songs.toDF(*songs.columns), F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    return query_groups.cogroup(song_groups).applyInArrow(rank_block, schema)


def _group_into_blocks(df: DataFrame, lane: Column) -> GroupedData:
    """Group rows into one block per cell and lane, assigning blocks to tasks round-robin.

    Blocks are few and expensive, so hash partitioning would leave some tasks idle.
    """
    n_tasks = parallelism(df.sparkSession)
    keys = {
        "task": F.expr(f"int((cell + lane) % {n_tasks})"),
        "block": F.expr("shiftleft(cell, 32) + lane"),
    }
    keyed = df.withColumn("lane", lane).withColumns(keys).drop("cell", "lanes", "lane")
    return keyed.repartitionById(n_tasks, "task").groupBy("task", "block")


def _with_matches(
    queries: pa.Table,
    songs: pa.Table,
    measure: Measure,
    k: int,
    passthrough_cols: list[str],
) -> pa.Table:
    if queries.num_rows == 0 or songs.num_rows == 0:
        return pa.table({})
    return queries.select(passthrough_cols).append_column(
        "matches", find_top_matches(queries, songs, measure, k)
    )
