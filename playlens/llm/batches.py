"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time, or on one document if that is longer.
TEXT_BYTES_AT_ONCE = 6 * 2**20


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into ranges that each hold less than ``limit`` before their last item."""
    starts_in = (sizes.cumsum(dtype=np.int64) - sizes) // limit
    return pairwise([*run_starts(starts_in).tolist(), len(sizes)])


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded amount of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, TEXT_BYTES_AT_ONCE):
            yield batch.slice(start, stop - start)
        _release_free_memory()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which they start and end. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """The strings between consecutive ``offsets`` of UTF-8 ``data``, without a copy."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start and end when laid in a row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of :func:`as_lists`. A null list counts as empty."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... up to each of ``sizes``, one after the other."""
    return np.arange(sizes.sum()) - sizes_to_offsets(sizes)[:-1].repeat(sizes)


def _release_free_memory() -> None:
    """Workers outlive their tasks, and their allocators would otherwise hold on to the most that any has needed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
