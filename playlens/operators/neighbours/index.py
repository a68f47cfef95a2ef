"""Select the cells to search for each query and merge the per-cell results."""

from __future__ import annotations

import math
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators import skew
from playlens.operators.neighbours import visits
from playlens.operators.neighbours.cells import OUTER_CELL, CellPartitioning
from playlens.operators.neighbours.measures import Measure
from playlens.session import materialize, materialize_and_count, materialize_as_parquet

# The sorts needed for cell partitioning do not pay off for a small catalogue, or for a medium one with few
# pairs to rank. Both are searched by brute force as a single cell.
SMALL_CATALOGUE = 16_384
MEDIUM_CATALOGUE = 131_072
MAX_BRUTE_FORCE_PAIRS = 2**32

# Up to this many queries, partitioning never pays off: broadcast them and scan the catalogue without shuffling it.
FEW_QUERIES = 256

# Queries from outside the catalogue search their candidate cells in waves that grow by this factor.
WAVE_GROWTH = 16


class SongIndex:
    """Top-k search index over a ``song, vectors`` catalogue with unique songs and finite vectors of equal length.

    Results are ``query, matches``, where ``matches`` is an array of ``cost, song, score``, best first, with ties
    broken by song name. A large catalogue is partitioned into cells once, on first use. Each query searches its most
    promising cell first. Those matches prune most other cells, and a second shuffle sends the query to the rest.
    """

    def __init__(self, catalogue: DataFrame, measure: Measure) -> None:
        self._songs = catalogue.select("song", "vectors")
        self._measure = measure
        self._n_songs, self._rank = self._songs.agg(
            F.count("*"), F.max(F.size("vectors"))
        ).first()

    def neighbours(self, k: int, query_songs: DataFrame | None = None) -> DataFrame:
        """Return the top ``k`` matches for every catalogue song, or only for those in ``query_songs.song``."""
        max_queries = self._n_songs
        is_small = self._n_songs <= SMALL_CATALOGUE
        if query_songs is not None:
            query_songs = query_songs.select("song").distinct()
        # The fast paths are exact. Skip them so that approximate search uses the same method at every input size.
        if self._measure.slack > 1 and self._n_songs:
            return self._through_cells(k, query_songs)
        if query_songs is not None and not is_small:
            query_songs, max_queries = materialize_and_count(query_songs)
            if max_queries <= FEW_QUERIES:
                query_table = _as_queries(
                    self._songs, F.broadcast(query_songs)
                ).toArrow()
                return _merge_top_matches(
                    visits.search_by_broadcast(
                        query_table, self._songs, self._measure, k
                    ),
                    k,
                )

        if is_small or (
            self._n_songs <= MEDIUM_CATALOGUE
            and max_queries * self._n_songs <= MAX_BRUTE_FORCE_PAIRS
        ):
            queries = _as_queries(self._songs, query_songs)
            results = visits.search_single_cell(
                queries, max_queries, self._songs, self._n_songs, self._measure, k
            )
            return results.select("query", "matches")
        return self._through_cells(k, query_songs)

    def best_for(self, queries: DataFrame, k: int, excluded: DataFrame) -> DataFrame:
        """Return the top ``k`` songs for each row of ``queries``, which has a unique ``query`` key and ``vectors``.

        ``excluded`` holds ``pair_id, query, song`` rows to omit from the results. Exclusions are collected per query
        and cell, so each array is bounded by the cell size regardless of how many songs a query excludes.
        """
        is_tiled = self._n_songs > SMALL_CATALOGUE
        initial_songs = (
            self._cells.songs.filter(F.col("cell") == OUTER_CELL)
            if is_tiled
            else self._songs
        )
        query_exclusions = (
            excluded.join(
                F.broadcast(
                    initial_songs.select("song", F.col("song").alias("in_rim"))
                ),
                "song",
                "left",
            )
            .groupBy("query")
            .agg(
                F.collect_set("in_rim").alias("excluded"),
                (F.count("*") + k).alias("depth"),
            )
        )
        prepared_queries = (
            queries.select("query", "vectors")
            .join(query_exclusions, "query", "left")
            .fillna({"depth": k})
        )
        max_songs = min(self._n_songs, SMALL_CATALOGUE)
        results = visits.search_single_cell(
            prepared_queries,
            queries.count(),
            initial_songs,
            max_songs,
            self._measure,
            k,
        )
        if is_tiled:
            results = results.withColumn("home", F.lit(OUTER_CELL))
            for wave in _wave_ranges(self._cells.n_cells):
                results = self._improve(results, k, excluded, wave)
        return results.select("query", "matches")

    @cached_property
    def _cells(self) -> CellPartitioning:
        return CellPartitioning(self._songs, self._n_songs, self._rank, self._measure)

    def _through_cells(self, k: int, query_songs: DataFrame | None) -> DataFrame:
        queries = _as_queries(self._cells.songs, query_songs).withColumns(
            {"home": F.col("cell"), "depth": F.lit(k)}
        )
        initial_results = visits.search_cells(queries, self._cells, self._measure, k)
        return self._improve(initial_results, k).select("query", "matches")

    def _improve(
        self,
        results: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        wave: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Refine each query's ``matches`` from candidate cells other than ``home``, optionally limited to one wave."""
        results = materialize(results)
        kth_match = F.get("matches", k - 1)
        threshold_cols = {
            "to_beat": F.coalesce(kth_match["cost"], F.lit(math.inf)),
            "last_song": kth_match["song"],
        }
        candidate_cells = self._cells.rivals(
            results.withColumns(threshold_cols).drop("matches")
        ).filter("cell != home")
        if wave is not None:
            cell_rank = F.row_number().over(
                Window.partitionBy("query").orderBy("bound", "first_song")
            )
            candidate_cells = candidate_cells.withColumn("turn", cell_rank).filter(
                F.col("turn").between(*wave)
            )
        probes = materialize(
            candidate_cells.select("query", "vectors", "to_beat", "cell")
        )
        if excluded is not None:
            pending_queries = materialize_as_parquet(probes.select("query").distinct())
            song_cells = self._cells.songs.select("song", "cell")
            excluded_with_cells = skew.join_lookup_tables(
                excluded, "pair_id", {"query": pending_queries, "song": song_cells}
            )
            probe_exclusions = excluded_with_cells.groupBy("query", "cell").agg(
                F.collect_set("song").alias("excluded")
            )
            probes = probes.join(probe_exclusions, ["query", "cell"], "left")
        new_matches = _merge_top_matches(
            visits.search_cells(probes, self._cells, self._measure, k), k
        ).toDF("query", "more")
        top_k = F.coalesce(
            F.slice(F.sort_array(F.concat("matches", "more")), 1, k), "matches"
        )
        return (
            results.join(new_matches, "query", "left")
            .withColumn("matches", top_k)
            .drop("more")
        )


def _as_queries(songs: DataFrame, query_songs: DataFrame | None) -> DataFrame:
    selected = (
        songs if query_songs is None else songs.join(query_songs, "song", "left_semi")
    )
    return selected.withColumnRenamed("song", "query")


def _wave_ranges(n_cells: int) -> list[tuple[int, int]]:
    """Return each wave's inclusive range of cell ranks. Matches from the top-ranked cells prune most later cells."""
    ends = [0]
    while (end := max(ends[-1], 1) * WAVE_GROWTH) * WAVE_GROWTH < n_cells:
        ends.append(end)
    return [
        (previous_end + 1, wave_end)
        for previous_end, wave_end in pairwise([*ends, n_cells])
    ]


def _merge_top_matches(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge results into the top ``k`` per query, collecting only the ``k`` arrays with the best first match."""
    row_no = F.row_number().over(
        Window.partitionBy("query").orderBy(F.get("matches", 0))
    )
    candidates = (
        partial_results.filter("size(matches) > 0")
        .withColumn("place", row_no)
        .filter(F.col("place") <= k)
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("matches"))), 1, k)
    return candidates.groupBy("query").agg(top_k.alias("matches"))
