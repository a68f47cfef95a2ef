"""Word shingling and overlap bounds for Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from playlens.llm.batches import (
    limit_batch_size,
    sizes_to_offsets,
    positions_within_groups,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Jaccard settings: ``words`` is the shingle size and ``percent`` is the minimum similarity for a match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return a lower bound on the overlap between a set of ``size`` and any matching set."""
        return -(-self.percent * size // 100)

    def needed_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of the given sizes to match."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that matches one of ``size`` with ``overlap`` shingles in common."""
        return (
            F.floor(overlap.cast("bigint") * (100 + self.percent) / self.percent) - size
        )


def shingle_sets(
    documents: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each ``text``, concatenated, and the count per text.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_size`` words yields a
    single shingle, or none if it has no words.
    """
    parts = [
        _deduplicate_hashes(*_shingle_hashes(batch["text"], shingle_size))
        for batch in limit_batch_size(documents.to_batches())
    ]
    hashes, sizes = zip(*parts, strict=True)
    return np.concatenate(hashes), np.concatenate(sizes)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(False)
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes[indices[is_word]], np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(texts)
    )


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, n_words = _word_hashes(texts)
    padding = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    padded = np.insert(word_hashes, n_words.cumsum().repeat(padding), 0)
    counts = np.maximum(n_words + padding - shingle_size + 1, 0)
    starts = sizes_to_offsets(n_words + padding)[:-1].repeat(
        counts
    ) + positions_within_groups(counts)
    hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= _MULTIPLIER
    return hashes[starts], counts


def _deduplicate_hashes(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.diff(sizes_to_offsets(is_first)[offsets])
