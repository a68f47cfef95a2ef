"""T-occurrence search over one shard's inverted index, using DivideSkip (Li, Lu and Lu, 2008).

A query's posting lists are split into long and short lists. The short lists are merged with a heap, skipping documents
that cannot reach the threshold, and the remaining candidates are looked up in the long lists by binary search. All
shingles of a shared passage have the same posting list, so identical lists are deduplicated and weighted.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np

from playlens.llm.batches import sizes_to_offsets, positions_within_groups, run_starts
from playlens.llm.jaccard.parity import ParityBitmaps

# μ in the paper: the total weight of the long lists is at most T / (μ · log₂(longest list length) + 1).
# Probes are vectorised here, so they are much cheaper than heap operations.
PROBE_COST = 0.0005

# Long lists probed per batch. Candidates that can no longer reach their required overlap are pruned between batches.
_PROBES_AT_ONCE = 32

# Prune candidates with the bitmap filter when a query has a posting list longer than this.
_LONGEST_UNFILTERED = 32


class InvertedIndex:
    """Index of documents numbered from 0. Document ``d`` has the distinct ``tokens[offsets[d]:offsets[d + 1]]``."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self.sizes = np.diff(offsets)
        self._by_document = tokens
        order = tokens.argsort(kind="stable")
        tokens = tokens[order]
        postings = np.arange(len(self.sizes)).repeat(self.sizes)[order]
        starts = run_starts(tokens)
        document_hashes = np.random.default_rng(0).integers(
            2**64, size=len(self.sizes), dtype=np.uint64
        )
        signatures = np.add.reduceat(document_hashes[postings], starts)
        _, unique_lists, self._list_of_token = np.unique(
            signatures, return_index=True, return_inverse=True
        )

        self._tokens = tokens[starts]
        self.lengths = np.diff(starts, append=len(tokens))[unique_lists]
        self._offsets = sizes_to_offsets(self.lengths)
        self._postings = postings[
            starts[unique_lists].repeat(self.lengths)
            + positions_within_groups(self.lengths)
        ]
        self._entries = self._entry(
            np.arange(len(unique_lists)).repeat(self.lengths), self._postings
        )

    @cached_property
    def bitmaps(self) -> ParityBitmaps:
        return ParityBitmaps(self._by_document, self.sizes)

    def lists_of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list ids for the distinct ``query`` tokens, longest first, and each list's token count."""
        positions = np.minimum(self._tokens.searchsorted(query), len(self._tokens) - 1)
        lists, weights = np.unique(
            self._list_of_token[positions[self._tokens[positions] == query]],
            return_counts=True,
        )
        longest_first = np.argsort(-self.lengths[lists])
        return lists[longest_first], weights[longest_first]

    def members(self, list_id: int, mask: np.ndarray) -> list[int]:
        postings = self._postings[self._offsets[list_id] : self._offsets[list_id + 1]]
        return postings[mask[postings]].tolist()

    def probe(self, lists: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Check whether each posting list contains each document, using binary search."""
        keys = self._entry(lists[:, None], documents)
        return self._entries.take(self._entries.searchsorted(keys), mode="clip") == keys

    def _entry(self, list_id: np.ndarray, document: np.ndarray) -> np.ndarray:
        return list_id * len(self.sizes) + document


class OverlapSearch:
    """Finds the documents ``d`` that contain at least ``min_overlap[d]`` of the distinct tokens in ``query``."""

    def __init__(
        self, index: InvertedIndex, query: np.ndarray, min_overlap: np.ndarray
    ) -> None:
        self._index, self._needed, (self._lists, self._weights) = (
            index,
            min_overlap,
            index.lists_of(query),
        )
        self._possible = min_overlap <= np.minimum(index.sizes, self._weights.sum())
        self.longest_list = index.lengths[self._lists].max(initial=0)
        if self.longest_list > _LONGEST_UNFILTERED:
            self._possible &= min_overlap <= index.bitmaps.most_overlap(query)

    def among(self, mask: np.ndarray) -> np.ndarray:
        """Return the matches among the documents selected by the boolean ``mask``."""
        index, lists, weights, mask = (
            self._index,
            self._lists,
            self._weights,
            mask & self._possible,
        )
        if not mask.any():
            return np.zeros(0, np.int64)
        threshold = int(self._needed[mask].min())
        cumulative_weights = sizes_to_offsets(weights)
        max_long_weight = min(
            threshold / (PROBE_COST * math.log2(self.longest_list) + 1), threshold - 1
        )
        n_long = cumulative_weights.searchsorted(max_long_weight, side="right") - 1

        short_lists = [index.members(list_id, mask) for list_id in lists[n_long:]]
        merged = list(
            merge_skip(
                short_lists,
                weights[n_long:].tolist(),
                threshold - int(cumulative_weights[n_long]),
            )
        )
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T
        while True:
            can_match = counts + cumulative_weights[n_long] >= self._needed[candidates]
            candidates = candidates[can_match]
            counts = counts[can_match]
            if n_long == 0 or len(candidates) == 0:
                return candidates
            batch = slice(max(n_long - _PROBES_AT_ONCE, 0), n_long)
            counts, n_long = (
                counts + weights[batch] @ index.probe(lists[batch], candidates),
                batch.start,
            )


def merge_skip(
    lists: Sequence[Sequence[int]], weights: Sequence[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(item, weight)`` for items whose total weight in the ascending ``lists`` is at least ``threshold``."""
    heap = [(items[0], list_id, 0) for list_id, items in enumerate(lists) if items]
    heapify(heap)
    while heap:
        item, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == item:
            popped.append(heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= threshold:
            yield item, weight
            skip_to = item + 1
        else:
            # Lists whose combined weight is below the threshold can all skip to the next list's current item.
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(heappop(heap))
                weight += weights[popped[-1][1]]
            if not heap:
                return
            skip_to = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(lists[list_id], skip_to, position)
            if position < len(lists[list_id]):
                heappush(heap, (lists[list_id][position], list_id, position))
