"""A bitmap filter that gives an upper bound on the overlap of two sets (Sandes, Teodoro and Melo, 2017).

Each token flips one bit. Shared tokens cancel out, so the Hamming distance between two bitmaps is at most the size of
the sets' symmetric difference. In a large group of documents just below the similarity threshold, all posting lists are
long and the merge cannot skip anything. The bound prunes most of such a group up front, with no false negatives.
"""

from __future__ import annotations

import numpy as np

BITS_PER_TOKEN = 8


class ParityBitmaps:
    """Bitmaps for sets of the given ``sizes``, whose distinct elements are concatenated in ``tokens``.

    The bitmap width scales with the mean set size.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        self._sizes = sizes
        self._n_words = BITS_PER_TOKEN * len(tokens) // (64 * len(sizes)) + 1
        self._bitmaps = self._flipped(tokens, sizes)

    def most_overlap(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each set's overlap with the distinct tokens in ``query``."""
        differing_bits = np.bitwise_count(
            self._bitmaps ^ self._flipped(query, np.array([len(query)]))
        )
        return (
            self._sizes + len(query) - differing_bits.sum(axis=0, dtype=np.int64)
        ) // 2

    def _flipped(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        bitmaps = np.zeros((self._n_words, len(sizes)), np.uint64)
        word, bit = np.divmod(tokens % (64 * self._n_words), 64)
        np.bitwise_xor.at(
            bitmaps,
            (word, np.arange(len(sizes)).repeat(sizes)),
            1 << bit.astype(np.uint64),
        )
        return bitmaps
