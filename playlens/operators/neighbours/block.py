"""Rank one block of songs for one block of queries within a task. Upstream partitioning keeps both blocks small."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.operators.neighbours.measures import Distance, Measure

MATCHES_SCHEMA = "array<struct<cost: double, song: string, score: double>>"

# Number of queries prefiltered per batch. Bounds the memory used by their song-query pairs.
QUERIES_PER_STEP = 32

# Maximum k-d tree leaf size. A query with a cost threshold scans only the leaves within its search radius.
SONGS_PER_LEAF = 64

# Abandon a query's radius search once it finds more than this multiple of k candidates, as the radius prunes little.
RADIUS_CANDIDATE_FACTOR = 4

# Tolerances well above the rounding and underflow error of a dot product with hundreds of components.
_RELATIVE_ERROR, _ABSOLUTE_ERROR = 1e-12, 1e-300


class Pairs(NamedTuple):
    """Song-query pairs, stored as parallel arrays of row indices."""

    song: np.ndarray
    query: np.ndarray


def find_top_matches(
    queries: pa.Table, songs: pa.Table, measure: Measure, k: int
) -> pa.ListArray:
    """Return the top ``k`` songs for each query's ``vectors``, best first, with ties broken by song name.

    The optional ``excluded`` and ``to_beat`` columns of ``queries`` give the songs to skip and the maximum cost.
    Pairs are prefiltered using bounding boxes and a matrix product; the remaining candidates are scored exactly.
    """
    query_vectors = _as_matrix(queries)
    query_cols = queries.column_names
    max_costs = (
        queries["to_beat"].to_numpy()
        if "to_beat" in query_cols
        else np.full(len(query_vectors), np.inf)
    )
    excluded = (
        queries["excluded"]
        if "excluded" in query_cols
        else pa.nulls(len(query_vectors), pa.list_(pa.string()))
    )
    names, song_vectors, excluded_pairs = _eligible_songs(songs, excluded, k)

    results = []
    for song_idx, query_idx in _candidate_pairs(
        query_vectors, song_vectors, excluded_pairs, measure, k, max_costs
    ):
        scores = measure.scores(
            query_vectors.take(query_idx, axis=0), song_vectors.take(song_idx, axis=0)
        )
        costs = measure.costs(scores)
        order = np.lexsort((song_idx, costs, query_idx))
        top_k = order[
            (_positions_within_groups(query_idx[order]) < k)
            & (costs <= max_costs[query_idx])[order]
        ]
        results.append((query_idx[top_k], song_idx[top_k], costs[top_k], scores[top_k]))

    query_idx, song_idx, costs, scores = map(np.concatenate, zip(*results, strict=True))
    matches = pa.record_batch(
        {"cost": costs, "song": names.take(song_idx), "score": scores}
    ).to_struct_array()
    offsets = np.append(
        0, np.bincount(query_idx, minlength=len(query_vectors)).cumsum()
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matches.take(query_idx.argsort(kind="stable"))
    )


def _eligible_songs(
    songs: pa.Table, excluded: pa.Array, k: int
) -> tuple[pa.Array, np.ndarray, Pairs]:
    """Return the names, vectors and excluded pairs of songs eligible for the top ``k``. Songs are sorted by name."""
    songs = songs.sort_by("song")
    n_excluded = pc.list_value_length(excluded).fill_null(0).to_numpy()
    song_vectors = _as_matrix(songs)
    is_eligible = _duplicate_ranks(song_vectors) < k + n_excluded.max()
    names = songs["song"].combine_chunks().filter(is_eligible)
    song_idx = pc.index_in(pc.list_flatten(excluded), names).fill_null(-1).to_numpy()
    query_idx = np.arange(len(n_excluded)).repeat(n_excluded)
    return (
        names,
        song_vectors[is_eligible],
        Pairs(song_idx[song_idx >= 0], query_idx[song_idx >= 0]),
    )


def _candidate_pairs(
    query_vectors: np.ndarray,
    song_vectors: np.ndarray,
    excluded_pairs: Pairs,
    measure: Measure,
    k: int,
    max_costs: np.ndarray,
) -> Iterator[Pairs]:
    """Yield batches of all pairs that may rank in the top ``k``. A query's pairs are all in the same batch."""
    squared_radii = measure.squared_radius(max_costs)
    if len(excluded_pairs.song) or np.isinf(squared_radii).all():
        yield from _prefilter_pairs(
            query_vectors, song_vectors, excluded_pairs, measure, k
        )
        return
    pairs_in_radius, fallback_idx = _radius_search(
        query_vectors, song_vectors, squared_radii, RADIUS_CANDIDATE_FACTOR * k
    )
    yield pairs_in_radius
    for song_idx, query_idx in _prefilter_pairs(
        query_vectors[fallback_idx], song_vectors, excluded_pairs, measure, k
    ):
        yield Pairs(song_idx, fallback_idx[query_idx])


def _radius_search(
    query_vectors: np.ndarray,
    song_vectors: np.ndarray,
    squared_radii: np.ndarray,
    max_candidates: int,
) -> tuple[Pairs, np.ndarray]:
    """Find the songs within each query's search radius.

    Return the pairs for queries with at most ``max_candidates`` candidates, and the indices of the other queries.
    """
    distance = Distance()
    column_major_queries = np.asfortranarray(query_vectors)
    query_matrix, song_matrix = distance.as_product(query_vectors, song_vectors)
    margins = (
        _RELATIVE_ERROR
        * (distance.term_sizes(query_vectors, song_vectors) + 4 * squared_radii)
        + _ABSOLUTE_ERROR
    )
    limits = squared_radii - np.square(query_vectors).sum(axis=1) + margins
    candidates = []
    n_candidates = np.zeros(len(query_vectors), np.int64)
    for leaf in _split_into_leaves(song_vectors, np.arange(len(song_vectors))):
        box_distances = distance.scores(
            column_major_queries,
            column_major_queries.clip(
                song_vectors[leaf].min(axis=0), song_vectors[leaf].max(axis=0)
            ),
        )
        active_idx = np.flatnonzero(
            (box_distances <= squared_radii) & (n_candidates <= max_candidates)
        )
        song_idx, query_idx = _pairs_within_limits(
            song_matrix[leaf], query_matrix.take(active_idx, axis=0), limits[active_idx]
        )
        candidates.append((leaf[song_idx], active_idx[query_idx]))
        n_candidates[active_idx] += np.bincount(query_idx, minlength=len(active_idx))
    song_idx, query_idx = map(np.concatenate, zip(*candidates, strict=True))
    is_complete = n_candidates[query_idx] <= max_candidates
    return Pairs(song_idx[is_complete], query_idx[is_complete]), np.flatnonzero(
        n_candidates > max_candidates
    )


def _split_into_leaves(
    vectors: np.ndarray, indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively bisect ``indices`` along the widest axis into leaves of at most ``SONGS_PER_LEAF`` songs."""
    if len(indices) <= SONGS_PER_LEAF:
        yield indices
        return
    axis_values = vectors[indices, np.ptp(vectors[indices], axis=0).argmax()]
    for half in np.array_split(indices[axis_values.argsort()], 2):
        yield from _split_into_leaves(vectors, half)


def _pairs_within_limits(
    song_matrix: np.ndarray, query_matrix: np.ndarray, limits: np.ndarray
) -> Pairs:
    """Return pairs whose dot product does not exceed the query's limit, including products that overflow to NaN."""
    return Pairs(
        *np.divmod(
            np.flatnonzero(~(song_matrix @ query_matrix.T > limits)), len(limits)
        )
    )


def _prefilter_pairs(
    query_vectors: np.ndarray,
    song_vectors: np.ndarray,
    excluded_pairs: Pairs,
    measure: Measure,
    k: int,
) -> Iterator[Pairs]:
    """For each batch of queries, yield all pairs that may rank in the top ``k``, in song order.

    Songs are assigned to groups round-robin. The ``k``-th smallest group minimum is a safe cutoff,
    because at least ``k`` songs cost no more than it.
    """
    query_matrix, song_matrix = measure.as_product(query_vectors, song_vectors)
    term_sizes = measure.term_sizes(query_vectors, song_vectors)
    n_groups = min(4 * k, len(song_vectors))
    for start in range(0, len(query_vectors), QUERIES_PER_STEP):
        batch = slice(start, start + QUERIES_PER_STEP)
        excluded_slice = slice(
            *excluded_pairs.query.searchsorted([batch.start, batch.stop])
        )
        excluded_idx = (
            excluded_pairs.song[excluded_slice],
            excluded_pairs.query[excluded_slice] - start,
        )

        approx_costs = song_matrix @ query_matrix[batch].T.copy()
        approx_costs[excluded_idx] = np.inf
        minima = (
            approx_costs[: len(approx_costs) - len(approx_costs) % n_groups]
            .reshape(-1, n_groups, approx_costs.shape[1])
            .min(axis=0)
        )
        cutoff = np.sort(minima, axis=0)[min(k, n_groups) - 1]
        margin = (
            _RELATIVE_ERROR * (term_sizes[batch] + abs(cutoff))
            + _ABSOLUTE_ERROR
            + measure.tie_width
        )
        is_pruned = approx_costs > cutoff + margin
        is_pruned[excluded_idx] = True
        song_idx, query_idx = np.divmod(
            np.flatnonzero(~is_pruned), approx_costs.shape[1]
        )
        yield Pairs(song_idx, query_idx + start)


def _duplicate_ranks(vectors: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row. Earlier duplicates of a vector take precedence in ties."""
    order = np.lexsort(vectors.T)
    vector_ids = np.append(0, np.diff(vectors[order], axis=0).any(axis=1).cumsum())
    ranks = np.empty_like(order)
    ranks[order] = _positions_within_groups(vector_ids)
    return ranks


def _positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``group_ids`` must be sorted ascending."""
    return np.arange(len(group_ids)) - group_ids.searchsorted(group_ids)


def _as_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vectors"]).to_numpy().reshape(table.num_rows, -1)
