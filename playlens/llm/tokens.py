"""Tokenize full texts by encoding only their distinct words.

Tokenizers that pre-tokenize into words never merge across the start of whitespace, or between a letter and a following
comma or period. Texts are split into chunks at those boundaries, each distinct chunk is encoded once, and the token ids
are reassembled with vectorized array operations.
"""

from __future__ import annotations

import os
import string
import zlib
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playlens.llm.batches import (
    split_ranges_by_size,
    flatten_list_array,
    sizes_to_offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)

END_ID = 0

# Limits for each worker's LRU cache, which maps short chunks to their token ids.
REMEMBERED_CHUNKS = 1_000_000
_LONGEST_REMEMBERED = 32
_MOST_PAGES = 100
_PAGE = pa.schema({"chunk": pa.large_string(), "ids": pa.list_(pa.int32())})

_CHARACTERS_PER_CALL = 2**14

_IS_SPACE, _IS_LETTER, _IS_STOP = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.whitespace, string.ascii_letters, ",.")
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAYBE_WIDE_SPACE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))

_PROBE = (
    "It's  a test,of the.cuts: 12 345 ,\n \n ünïcode\u00a0 ends.\n\nSo\tit, too... "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class ChunkEncoder(ABC):
    """Encodes texts using a ``tokenizer.json`` definition, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self._pages: deque[pa.RecordBatch] = deque(maxlen=_MOST_PAGES)

    @classmethod
    def shared(cls, spark: SparkSession, path: str) -> Callable[[], Self]:
        """Return a function that tasks call to get their worker's encoder. Only the driver needs the tokenizer file."""
        definition = Path(path).read_text(encoding="utf-8")
        encoder = cls(definition)
        probe = _PROBE + " x ".join(
            token.content
            for token in encoder.library.get_added_tokens_decoder().values()
        )
        if (
            encoder.encode(pa.array([probe]))[0].tolist()
            != encoder.library.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(f"{path} does not encode word by word")
        broadcast_state = spark.sparkContext.broadcast({"definition": definition})

        def get_worker_encoder() -> Self:
            # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = cls(
                    broadcast_state.value["definition"]
                )
            return broadcast_state.value["encoder"]

        return get_worker_encoder

    @abstractmethod
    def encode_chunks(self, chunks: Sequence[str]) -> Iterable[Sequence[int]]:
        """Return the token ids of each chunk. A chunk is a word with its leading whitespace, or any longer text."""

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the text boundary offsets. Appends ``end_id`` to each text if given."""
        chunks, first_chunk_indices = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        ids, chunk_offsets = flatten_list_array(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = chunk_offsets[first_chunk_indices]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's token ids, encoding only cache misses. Short chunks form the newest cache page."""
        hits, hit_indices = self._recall(distinct_chunks)
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        misses = distinct_chunks.take(miss_indices)
        new_entries = pa.record_batch(
            [misses, list(self.encode_chunks(misses.to_pylist()))], schema=_PAGE
        )
        entries = pa.concat_batches([*hits, new_entries])

        self._pages.append(
            entries.filter(
                pc.binary_length(entries["chunk"]).to_numpy() <= _LONGEST_REMEMBERED
            )
        )
        while sum(map(len, self._pages)) > REMEMBERED_CHUNKS:
            self._pages.popleft()
        return entries["ids"].take(np.append(hit_indices, miss_indices).argsort())

    def _recall(
        self, distinct_chunks: pa.Array
    ) -> tuple[list[pa.RecordBatch], np.ndarray]:
        """Pop matching entries from each cache page and return them with their indices in ``distinct_chunks``."""
        cached_chunks = pa.Table.from_batches(self._pages, _PAGE)["chunk"]
        indices = pc.index_in(cached_chunks, distinct_chunks).fill_null(-1).to_numpy()
        hits = []
        for i, (start, stop) in enumerate(
            pairwise(sizes_to_offsets([len(page) for page in self._pages]))
        ):
            hits.append(self._pages[i].filter(indices[start:stop] >= 0))
            self._pages[i] = self._pages[i].filter(indices[start:stop] < 0)
        return hits, indices[indices >= 0]


class LibraryEncoder(ChunkEncoder):
    """Chunk encoder backed by the ``tokenizers`` library."""

    def encode_chunks(self, chunks: Sequence[str]) -> Iterator[Sequence[int]]:
        """Encode chunks in batches, separated by a special token, to amortize the per-call overhead."""
        added_tokens = [
            (token.content, token_id)
            for token_id, token in self.library.get_added_tokens_decoder().items()
        ]
        separator, separator_id = min(added_tokens, default=("", None))
        for start, stop in split_ranges_by_size(
            np.fromiter(map(len, chunks), np.int64, len(chunks)), _CHARACTERS_PER_CALL
        ):
            batch = chunks[start:stop]
            if separator_id is None or separator in "".join(batch):
                yield from map(self._ids, batch)
            else:
                ids = self._ids(separator.join(batch))
                boundaries = [
                    -1,
                    *np.flatnonzero(np.equal(ids, separator_id)).tolist(),
                    len(ids),
                ]
                yield from (
                    ids[previous_end + 1 : end]
                    for previous_end, end in pairwise(boundaries)
                )

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of the ids between each pair of consecutive offsets, packed as little-endian uint32."""
    packed = ids.astype("<u4")
    return np.array(
        [zlib.crc32(packed[start:stop]) for start, stop in pairwise(offsets.tolist())],
        np.int64,
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of chunks and the offsets that delimit each text's chunks."""
    data, offsets = to_utf8_buffers(texts)
    candidates = np.flatnonzero(data[1:] <= ord(".")) + 1
    prev_bytes = data[candidates - 1]
    next_bytes = data[candidates]
    follows_non_space = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~_MAYBE_WIDE_SPACE[data[candidates - 2]]
    )
    ends_word = (follows_non_space & _IS_SPACE[next_bytes]) | (
        _IS_LETTER[prev_bytes] & _IS_STOP[next_bytes]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[ends_word]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, boundaries), boundaries.searchsorted(offsets)
