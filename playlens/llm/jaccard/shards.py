"""A sharded inverted index with bounded shard size, and query routing to candidate shards.

Each set's shingles are sorted by ascending frequency. If two sets match, their first common shingle is in the *prefix*
of both (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006), so a query is routed only to shards where one of its
prefix shingles also appears in a prefix. Prefixes are used only for routing: a shard is searched with the full query set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.batches import flatten_list_array
from playlens.llm.blocks import Blocks, cogroup_by_block, estimate_num_tasks
from playlens.llm.jaccard.divide_skip import InvertedIndex, OverlapSearch
from playlens.llm.jaccard.shingles import Similarity
from playlens.operators import skew
from playlens.session import materialize_as_parquet

SHINGLES_PER_SHARD = 2**18

# Queries with long posting lists probe every Nth document first: one match lets them skip the rest of its component.
_PROBE_STRIDE = 64

# Length and position filter: whether a prefix shingle can be the first one shared with a match, given a shard's stats.
CANDIDATE_CONDITION = "smallest <= reach AND n_shingles <= widest"


class ShardedIndex:
    """An index over ``n_shingles, shingles, prefix_length`` rows. ``shingles`` may omit those unique to one set.

    Sets are clustered by minimum hash, so near-duplicates usually land in the same shard. An oversized cluster spans
    multiple shards.
    """

    def __init__(self, sets: DataFrame, similarity: Similarity) -> None:
        sort_keys = F.array_min("shingles"), F.col("document_row")
        clustered = sets.repartitionByRange(
            estimate_num_tasks(sets), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        self.shards = Blocks(clustered, F.size("shingles"), SHINGLES_PER_SHARD)
        self._similarity = similarity

    def prefixes(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Return a row per prefix ``shingle``. ``reach`` is the maximum size of a match that first overlaps there."""
        exploded = F.posexplode(F.slice("shingles", 1, "prefix_length")).alias(
            "place", "shingle"
        )
        entries = rows.select(
            "block",
            "row_id",
            "n_shingles",
            F.size("shingles").alias("n_listed"),
            *extra_cols,
            exploded,
        )
        max_match_size = self._similarity.largest_partner(
            F.col("n_shingles"), F.col("n_listed") - F.col("place")
        )
        return entries.withColumn("reach", max_match_size)

    def directory(self) -> DataFrame:
        """Return the min set size (``smallest``) and max ``reach`` (``widest``) per ``block`` and prefix ``shingle``."""
        by_shard = self.prefixes(self.shards.rows).groupBy("block", "shingle")
        return by_shard.agg(
            F.min("n_shingles").alias("smallest"), F.max("reach").alias("widest")
        )

    def routes(self, probes: DataFrame) -> DataFrame:
        """Map rows from :meth:`prefixes` to their candidate shards, as distinct ``row_id, block`` pairs."""
        candidates = probes.select("shingle", "row_id", "n_shingles", "reach").join(
            self.directory(), "shingle"
        )
        return (
            candidates.filter(CANDIDATE_CONDITION).select("row_id", "block").distinct()
        )

    def spanning_links(self, rows: DataFrame, routes: DataFrame) -> DataFrame:
        """Return edges connecting each routed query's ``component`` to the components of all its matches.

        ``rows`` holds the shard rows with their current components. Documents already connected to a query are
        skipped, so each shard emits a spanning forest rather than all matching pairs.
        """
        return self._visit(
            rows, routes, _find_spanning_edges, "component bigint, linked bigint"
        )

    def link_counts(self, routes: DataFrame) -> DataFrame:
        """Count the other sets that each routed query matches, as ``row_id, n_links``."""
        per_shard = self._visit(
            self.shards.rows, routes, _count_links, "row_id bigint, n_links bigint"
        )
        return per_shard.groupBy("row_id").agg(F.sum("n_links").alias("n_links"))

    def _visit(
        self,
        rows: DataFrame,
        routes: DataFrame,
        result_fn: Callable[[pa.Table, pa.Table, Iterator[OverlapSearch]], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self._similarity

        def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            return (
                result_fn(queries, shard, _build_searches(queries, shard, similarity))
                if len(queries)
                else pa.table({})
            )

        rows = rows.drop("document_row", "doc_id", "prefix_length")
        # A large cluster's representative fans out to all of its shards, so spread that replication across tasks.
        routed_queries = skew.join_lookup_tables(
            materialize_as_parquet(routes), "block", {"row_id": rows.drop("block")}
        )
        return cogroup_by_block(routed_queries, rows, search_shard, schema)


def _build_searches(
    queries: pa.Table, shard: pa.Table, similarity: Similarity
) -> Iterator[OverlapSearch]:
    index = InvertedIndex(*flatten_list_array(shard["shingles"]))
    sizes = shard["n_shingles"].to_numpy()
    shingles, offsets = flatten_list_array(queries["shingles"])
    for size, (start, stop) in zip(
        queries["n_shingles"].to_pylist(), pairwise(offsets), strict=True
    ):
        yield OverlapSearch(
            index, shingles[start:stop], similarity.needed_overlap(size, sizes)
        )


def _find_spanning_edges(
    queries: pa.Table, shard: pa.Table, searches: Iterator[OverlapSearch]
) -> pa.Table:
    components = shard["component"].to_numpy().copy()
    parents = {}
    probe_mask = np.arange(len(shard)) % _PROBE_STRIDE == 0
    for root, search in zip(queries["component"].to_pylist(), searches, strict=True):
        while root in parents:
            root = parents[root]
        for mask in (
            (probe_mask, ~probe_mask)
            if search.longest_list > _PROBE_STRIDE
            else (True,)
        ):
            if matched_roots := set(
                components[search.among(mask & (components != root))].tolist()
            ):
                root, *other_roots = sorted({root, *matched_roots})
                parents |= dict.fromkeys(other_roots, root)
                components[np.isin(components, other_roots)] = root
    edges = np.array(list(parents.items()), np.int64).reshape(-1, 2)
    return pa.table({"component": edges[:, 0], "linked": edges[:, 1]})


def _count_links(
    queries: pa.Table, shard: pa.Table, searches: Iterator[OverlapSearch]
) -> pa.Table:
    row_ids = shard["row_id"].to_numpy()
    counts = [
        len(search.among(row_ids != query_id))
        for query_id, search in zip(queries["row_id"].to_pylist(), searches)
    ]
    return pa.table({"row_id": queries["row_id"], "n_links": counts})
