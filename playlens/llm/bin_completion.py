"""Bin packing by bin completion (Korf, 2003) for a single pool of item lengths.

The search fills one bin at a time, starting from the largest remaining item and branching on undominated completions.
A branch is pruned when its total wasted space is too large to improve on the incumbent. Best-fit decreasing
provides the initial incumbent and completes the current branch if the search budget is exhausted.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

Bin = list[int]


def best_fit(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: place each item, longest first, in the fullest bin that can hold it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(open_bins, (length, 0))
        if i == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(i)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the number of bins required (Martello and Toth, 1990)."""
    sorted_lengths = sorted(lengths)
    prefix_sums = [0, *accumulate(sorted_lengths)]
    n_small = bisect_right(sorted_lengths, capacity // 2)
    bounds = [len(sorted_lengths) - n_small]
    for threshold in set(sorted_lengths[:n_small]):
        # Items larger than ``capacity - threshold`` cannot share a bin with any item of size ``threshold`` or more.
        low = bisect_left(sorted_lengths, threshold)
        high = bisect_right(sorted_lengths, capacity - threshold)
        bounds.append(
            len(sorted_lengths)
            - high
            + math.ceil((prefix_sums[high] - prefix_sums[low]) / capacity)
        )
    return max(bounds)


def pack_bins(
    lengths: Sequence[int], capacity: int, max_steps: float = math.inf
) -> list[Bin]:
    """Return the best packing found within ``max_steps`` search steps, which is optimal if the search completes.

    Each length must be between 1 and ``capacity``.
    """
    return _BinCompletionSearch(lengths, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: float) -> None:
        self._capacity = capacity
        self._effort = max_steps
        self._total = sum(lengths)
        self._left = Counter(lengths)
        self._sizes = sorted(self._left)
        self._best = best_fit(lengths, capacity)
        self._floor = lower_bound(lengths, capacity)
        self._filled: list[Bin] = []
        self._waste = 0

    def run(self) -> list[Bin]:
        stack = [self._fillings()]
        while stack and len(self._best) > self._floor and self._effort > 0:
            if next(stack[-1], None) is None:
                stack.pop()
            elif self._sizes:
                stack.append(self._fillings())
            else:
                self._best = list(self._filled)
        if self._effort <= 0:
            return min(
                self._best,
                self._filled + best_fit(self._left.elements(), self._capacity),
                key=len,
            )
        return self._best

    def _spare(self) -> int:
        """Return the remaining waste budget for a packing with one fewer bin than the incumbent."""
        return (len(self._best) - 1) * self._capacity - self._total - self._waste

    def _fillings(self) -> Iterator[Bin]:
        """Apply and yield each viable completion of the next bin, backtracking between candidates."""
        largest = self._sizes[-1]
        self._take([largest])
        for completion in self._completions(self._capacity - largest):
            waste = self._capacity - largest - sum(completion)
            self._take(completion)
            if waste <= self._spare() and not self._is_dominated(completion, waste):
                self._filled.append([largest, *completion])
                self._waste += waste
                yield self._filled[-1]
                self._waste -= waste
                self._filled.pop()
            self._put_back(completion)
        self._put_back([largest])

    def _completions(self, free_space: int) -> Iterator[Bin]:
        """Yield subsets that fit in ``free_space``: exact fits first, then increasingly wide ranges of waste.

        Within each range, subsets with fewer items come first.
        """
        min_waste = 0
        while min_waste <= min(self._spare(), free_space):
            max_waste = min(2 * min_waste, self._spare(), free_space)
            for count in range(free_space // self._sizes[0] + 1 if self._sizes else 1):
                yield from self._subsets(
                    count, free_space - max_waste, free_space - min_waste, free_space
                )
            min_waste = max(max_waste, min_waste) + 1

    def _subsets(
        self, count: int, min_sum: int, max_sum: int, max_size: int
    ) -> Iterator[Bin]:
        """Yield subsets of ``count`` items, each at most ``max_size``, with a sum from ``min_sum`` to ``max_sum``.

        Subsets of similarly sized items come first, which saves small items for gaps that nothing else fits.
        """
        if count == 0:
            if min_sum <= 0 <= max_sum:
                yield []
            return
        sizes = self._sizes
        stop = bisect_right(sizes, min(max_size, max_sum - (count - 1) * sizes[0]))
        for i in range(bisect_left(sizes, min_sum / count), stop):
            size = sizes[i]
            for copies in range(min(self._left[size], count, max_sum // size), 0, -1):
                self._effort -= 1
                if self._effort <= 0:
                    return
                for rest in self._subsets(
                    count - copies,
                    min_sum - copies * size,
                    max_sum - copies * size,
                    size - 1,
                ):
                    yield [size] * copies + rest

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added to ``completion`` or replace a subset no larger than itself."""
        subset_sums, multi_item_sums = set(), set()
        for size in completion:
            multi_item_sums |= {total + size for total in subset_sums}
            subset_sums |= {size, *multi_item_sums}
        self._effort -= len(subset_sums)
        return any(
            bisect_left(self._sizes, total + (total not in multi_item_sums))
            < bisect_right(self._sizes, total + waste)
            for total in (0, *subset_sums)
        )

    def _take(self, items: Bin) -> None:
        for size in items:
            self._left[size] -= 1
            if not self._left[size]:
                del self._sizes[bisect_left(self._sizes, size)]

    def _put_back(self, items: Bin) -> None:
        for size in items:
            if not self._left[size]:
                insort(self._sizes, size)
            self._left[size] += 1
