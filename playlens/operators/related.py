"""Song similarity search and per-user recommendations.

``model`` is always a servable factor table (see :func:`playlens.operators.model.filter_servable`). A song can
appear among its own neighbours, and ties are broken by song name in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.vectors import dot, squared_distance
from playlens.operators.model import RANK
from playlens.operators.neighbours import Cosine, Distance, DotProduct, SongIndex
from playlens.operators.ordering import number_rows, top_rows

# Default top-k sizes for related-song responses, cosine similarity search and user recommendations.
ANSWER_SIZE = 20
COSINE_LIST_SIZE = 100
USER_LIST_SIZE = 10


class RelatedSongsIndex:
    """Nearest-neighbour index over a model, built once and reused for any number of query songs."""

    def __init__(
        self, model: DataFrame, size: int = ANSWER_SIZE, slack: float = 1.0
    ) -> None:
        self._size = size
        self._index = SongIndex(model, Distance(slack))

    def matches(
        self, queries: DataFrame | None = None, include_self: bool = True
    ) -> DataFrame:
        """Return ``song, matches`` for the model's songs in ``queries.song``, or for all of them if omitted."""
        if include_self:
            return self._index.neighbours(self._size, queries).toDF("song", "matches")
        other_matches = F.filter(
            "matches", lambda match: match["song"] != F.col("query")
        )
        neighbours = self._index.neighbours(self._size + 1, queries)
        return neighbours.select("query", F.slice(other_matches, 1, self._size)).toDF(
            "song", "matches"
        )

    def answers(self, queries: DataFrame) -> DataFrame:
        """Return :meth:`matches` in the request history format, ``song, songs``."""
        return to_song_lists(self.matches(queries))


def to_song_lists(matches: DataFrame) -> DataFrame:
    """Drop the scores from each match list, returning ``song, songs``."""
    return matches.select("song", F.col("matches.song").alias("songs"))


def explode_matches(
    matches: DataFrame, song_name: str = "related_song", score_name: str = "distance"
) -> DataFrame:
    """Explode to one row per match, with the other columns, a 1-based ``place``, the matched song and its score."""
    cols = [name for name in matches.columns if name != "matches"]
    match_cols = F.col("col.song").alias(song_name), F.col("col.score").alias(
        score_name
    )
    return matches.select(*cols, F.posexplode("matches")).select(
        *cols, (F.col("pos") + 1).alias("place"), *match_cols
    )


def find_nearest_songs(
    model: DataFrame, song: str | None, size: int = ANSWER_SIZE
) -> DataFrame:
    """Return ``song, place, related_song, distance`` for one song in a single scan; empty if the song is unknown."""
    nearest = top_rows(
        _with_distance_to(model, song).drop("vectors"), ["distance", "song"], size
    )
    query_song = F.lit(song).cast("string")
    return nearest.select(
        query_song.alias("song"),
        "place",
        F.col("song").alias("related_song"),
        "distance",
    )


def rank_by_distance(model: DataFrame, song: str | None) -> DataFrame:
    """Rank all songs in the model by ascending distance to ``song``, returning ``song, place, distance, vectors``."""
    ranked = number_rows(_with_distance_to(model, song), ["distance", "song"], "place")
    return ranked.select("song", "place", "distance", "vectors")


def find_similar_by_cosine(
    model: DataFrame, queries: DataFrame, size: int = COSINE_LIST_SIZE, rank: int = RANK
) -> DataFrame:
    """Return ``song, place, related_song, similarity`` by cosine. Excludes zero vectors, for which it is undefined."""
    neighbours = SongIndex(_normalize_vectors(model, rank), Cosine()).neighbours(
        size, queries
    )
    return explode_matches(neighbours.toDF("song", "matches"), score_name="similarity")


def recommend(
    users: DataFrame, model: DataFrame, played: DataFrame, size: int = USER_LIST_SIZE
) -> DataFrame:
    """Return each user's top songs as ``user_id, place, song, predicted``, excluding pairs already in ``played``."""
    queries = users.withColumnRenamed("user_id", "query")
    played_pairs = played.select(
        F.col("triplet_id").alias("pair_id"), F.col("user_id").alias("query"), "song"
    )
    recommendations = SongIndex(model, DotProduct()).best_for(
        queries, size, excluded=played_pairs
    )
    return explode_matches(
        recommendations.toDF("user_id", "matches"), "song", "predicted"
    )


def compute_hit_rates(recommendations: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute the hit rate of :func:`recommend` per ``place``. ``ground_truth`` must hold distinct user-song pairs."""
    hits = ground_truth.select("user_id", "song", F.lit(True).alias("is_hit"))
    by_place = recommendations.join(hits, ["user_id", "song"], "left").groupBy("place")
    counts = by_place.agg(
        F.count("*").alias("n_recommended"), F.count("is_hit").alias("n_listened")
    )
    return counts.withColumn("hit_rate", F.col("n_listened") / F.col("n_recommended"))


def _with_distance_to(model: DataFrame, song: str | None) -> DataFrame:
    query = model.filter(F.col("song") == F.lit(song)).select("vectors").first()
    if query is None:
        return model.limit(0).withColumn("distance", F.lit(0.0))
    return model.withColumn(
        "distance",
        squared_distance(F.lit(query.vectors), F.col("vectors"), len(query.vectors)),
    )


def _normalize_vectors(model: DataFrame, rank: int) -> DataFrame:
    """L2-normalize nonzero vectors, first scaling by the largest absolute component to avoid overflow and underflow."""
    vector = F.col("vectors")

    def divide_vector(divisor: Column) -> Column:
        return F.array(*(F.try_divide(vector[j], divisor) for j in range(rank)))

    max_abs = F.array_max(F.array(*(F.abs(vector[j]) for j in range(rank))))
    scaled = model.filter(max_abs > 0).withColumn("vectors", divide_vector(max_abs))
    return scaled.withColumn(
        "vectors", divide_vector(F.sqrt(dot(vector, vector, rank)))
    )
