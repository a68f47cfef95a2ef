"""Partition a catalogue into cells of nearby songs, and find the candidate cells for each query.

Songs are sorted along their widest axis and recursively split into slabs (Sort-Tile-Recursive; Leutenegger, Lopez and
Edgington, 1997). Slabs that fit in one task are bisected, as in a k-d tree, so that cells are bounded on as many axes
as possible. Splitting by position rather than by value keeps cell sizes equal, even with many duplicate vectors.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.evaluation import prevent_pushdown
from playlens.functions.vectors import components, squared_distance
from playlens.operators.neighbours.measures import Measure, sqrt_upper_bound
from playlens.operators.ordering import number_rows
from playlens.operators.skew import broadcast_if_small
from playlens.session import materialize

SONGS_PER_CELL = 4096
SLABS_PER_SPLIT = 8

# Number of bottom tree levels that are split within a single task, which holds at most 64 cells.
LOCAL_LEVELS = 2

# For measures that favour outliers, this cell holds the songs farthest from the centre and fully answers most queries.
OUTER_CELL = 0

# Share of the outer cell reserved for the first songs by name, which are the top matches when all scores tie.
FIRST_NAMES_SHARE = 1 / 16


class CellPartitioning:
    """A catalogue of ``n_songs`` songs partitioned into cells. ``songs`` has the columns ``song, vectors, cell``."""

    def __init__(
        self, catalogue: DataFrame, n_songs: int, rank: int, measure: Measure
    ) -> None:
        self.n_cells = math.ceil(n_songs / SONGS_PER_CELL)
        self._levels = next(
            levels for levels in count(1) if SLABS_PER_SPLIT**levels >= self.n_cells
        )
        self._measure, self._axes = measure, range(rank)

        component_cols = [F.col("vectors")[axis] for axis in self._axes]
        max_name_bytes, self._centre, variances = catalogue.agg(
            F.max(F.octet_length("song")),
            F.array(*map(F.avg, component_cols)),
            F.array(*map(F.var_pop, component_cols)),
        ).first()
        centre_distance = sqrt_upper_bound(
            squared_distance(F.col("vectors"), F.lit(self._centre), rank)
        )
        tiled = self._tile(catalogue.withColumn("reach", centre_distance), variances)
        self.songs, self._boxes = tiled.drop("reach"), materialize(self._enclose(tiled))
        self._bytes_per_box = max_name_bytes + 16 * rank

    def rivals(self, queries: DataFrame) -> DataFrame:
        """Return a row per query and ``cell`` that may improve its matches, with ``bound`` and ``first_song``.

        ``queries`` must have ``vectors``; ``to_beat`` and ``last_song``, the cost and name of the current k-th match;
        and ``depth``, the maximum number of duplicates of one vector the query may need. The tree is traversed
        top-down with one join per level, pruning every bounding box that cannot improve on the k-th match.
        """
        wins_tie = "bound = to_beat AND (last_song IS NULL OR first_song < last_song)"
        may_improve = f"(bound < to_beat OR {wins_tie}) AND copies_before < depth"
        bound = prevent_pushdown(self._measure.bound(self._centre))
        first_child = F.col("cell") * SLABS_PER_SPLIT
        frontier = self._with_components(queries).withColumn(
            "cell", F.lit(0).cast("bigint")
        )
        for level in reversed(range(self._levels)):
            n_boxes = math.ceil(self.n_cells / SLABS_PER_SPLIT**level)
            boxes = broadcast_if_small(
                self._boxes.filter(F.col("level") == level),
                n_boxes,
                self._bytes_per_box,
            )
            candidates = (
                frontier.withColumn(
                    "cell",
                    F.explode(
                        F.sequence(first_child, first_child + SLABS_PER_SPLIT - 1)
                    ),
                )
                .join(boxes, "cell")
                .withColumn("bound", bound)
                .filter(may_improve)
            )
            frontier = candidates.select(frontier.columns)
        return candidates.select(*queries.columns, "cell", "bound", "first_song")

    def _tile(self, songs: DataFrame, variances: list[float]) -> DataFrame:
        outer_sort_key = (
            _outer_cell_order(songs) if self._measure.favours_outliers else None
        )

        def choose_split_key(n_parts: int) -> Column:
            axis = max(self._axes, key=variances.__getitem__)
            variances[axis] /= n_parts**2
            axis_value = F.col("vectors")[axis]
            return (
                axis_value
                if outer_sort_key is None
                else F.when(F.col("cell") == OUTER_CELL, outer_sort_key).otherwise(
                    axis_value
                )
            )

        songs = songs.withColumn("cell", F.lit(OUTER_CELL).cast("bigint"))
        for level in reversed(range(LOCAL_LEVELS, self._levels)):
            keyed = songs.withColumn("along", choose_split_key(SLABS_PER_SPLIT))
            ranked = number_rows(keyed, ["cell", "along", "song"], "position", start=0)
            slab = F.expr(f"position div {SONGS_PER_CELL * SLABS_PER_SPLIT**level}")
            songs = ranked.withColumn("cell", slab).drop("along", "position")

        # Repartition by slab once so that all the bisections share a single shuffle.
        songs = songs.withColumn("slab", F.col("cell")).repartition("slab")
        for splits_left in reversed(
            range((min(self.n_cells, SLABS_PER_SPLIT**LOCAL_LEVELS) - 1).bit_length())
        ):
            row_no = F.row_number().over(
                Window.partitionBy("slab", "cell").orderBy(choose_split_key(2), "song")
            )
            songs = songs.withColumn(
                "cell",
                2 * F.col("cell")
                + (row_no > SONGS_PER_CELL << splits_left).cast("int"),
            )
        return materialize(songs.drop("slab"))

    def _enclose(self, tiled: DataFrame) -> DataFrame:
        """Compute the bounding box of every cell (level 0) and of every slab at higher levels.

        For cells that contain only duplicates of one vector, ``copies_before`` counts the duplicates in earlier such
        cells. Those sort first by name and win ties, so a query searches only a few of a hot vector's cells.
        """
        low_cols, high_cols = (
            [f"{corner}{axis}" for axis in self._axes] for corner in ("low", "high")
        )
        cells = self._with_components(tiled).groupBy("cell")
        boxes = cells.agg(
            *(F.min(f"x{axis}").alias(low_cols[axis]) for axis in self._axes),
            *(F.max(f"x{axis}").alias(high_cols[axis]) for axis in self._axes),
            F.max("reach").alias("reach"),
            F.min("song").alias("first_song"),
        )
        n_prior_duplicate_cells = (
            F.row_number()
            .over(Window.partitionBy(*low_cols, *high_cols).orderBy("cell"))
            .cast("bigint")
            - 1
        )
        copies_before = F.when(
            F.array(*low_cols) == F.array(*high_cols),
            n_prior_duplicate_cells * SONGS_PER_CELL,
        ).otherwise(0)
        slabs = F.array(
            *(
                F.expr(f"cell div {SLABS_PER_SPLIT**level}")
                for level in range(self._levels)
            )
        )
        return (
            boxes.withColumn("copies_before", copies_before)
            .select("*", F.posexplode(slabs).alias("level", "slab"))
            .groupBy("level", F.col("slab").alias("cell"))
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in [*low_cols, "first_song", "copies_before"]
                ),
                *(F.max(name).alias(name) for name in [*high_cols, "reach"]),
            )
        )

    def _with_components(self, df: DataFrame) -> DataFrame:
        return df.select("*", *components(F.col("vectors"), len(self._axes), "x"))


def _outer_cell_order(songs: DataFrame) -> Column:
    first_songs = (
        songs.select("song")
        .orderBy("song")
        .limit(math.ceil(SONGS_PER_CELL * FIRST_NAMES_SHARE))
    )
    cutoff_name = first_songs.agg(F.max("song")).first()[0]
    return F.when(F.col("song") <= cutoff_name, -math.inf).otherwise(-F.col("reach"))
