"""Byte-pair encoding using a priority queue of merge ranks, and decoding by concatenating vocabulary strings.

The vocabulary and merges come from a ``tokenizer.json`` file. Unicode normalisation and pre-tokenization are delegated
to the ``tokenizers`` library because they depend on its character tables; merging and decoding are implemented here.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.batches import (
    to_list_array,
    limit_batch_size,
    split_ranges_by_size,
    flatten_list_array,
)
from playlens.llm.tokens import ChunkEncoder

IDS_PER_BATCH = 2**20

# Maps a pair of adjacent symbols to (merge rank, merged symbol).
Merges = Mapping[tuple[int, int], tuple[int, int]]

_TOMBSTONE = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


def merge_symbols(word: Sequence[int], merges: Merges) -> list[int]:
    """Apply merges in rank order in O(n log n), breaking ties by leftmost position.

    The symbols form a doubly linked list. A heap entry is skipped as stale if the pair at its position has changed.
    """
    symbols = [_TOMBSTONE, *word, _TOMBSTONE]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    heap = [
        (merge, i)
        for i, pair in enumerate(pairwise(symbols))
        if (merge := merges.get(pair))
    ]
    heapify(heap)
    while heap:
        merge, left = heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        symbols[left], symbols[right] = merge[1], _TOMBSTONE
        next_index[left] = next_index[right]
        prev_index[next_index[right]] = left
        for i in (prev_index[left], left):
            if next_merge := merges.get((symbols[i], symbols[next_index[i]])):
                heappush(heap, (next_merge, i))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class Vocabulary:
    """The tokens and merges of a BPE model."""

    def __init__(self, definition: Mapping) -> None:
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        decoder = (definition["decoder"] or {}).get("type")
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            flag
            for flag in _UNSUPPORTED_TOKEN_FLAGS
            if any(token[flag] for token in added_tokens)
        ]
        if model["type"] != "BPE" or decoder not in (None, "ByteLevel") or unsupported:
            raise ValueError(
                f"unsupported tokenizer: {model['type']} with decoder {decoder} and options {unsupported}"
            )

        ids = model["vocab"]
        self.special = {token["content"]: token["id"] for token in added_tokens}
        self._ids = ids
        self._word_end = model.get("end_of_word_suffix") or ""
        self._byte_level = decoder is not None
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._strings = self._strings_by_id()

    def encode_word(self, word: str) -> list[int]:
        """Encode a word as token ids, skipping out-of-vocabulary characters."""
        characters = [*word[:-1], word[-1] + self._word_end]
        return merge_symbols(
            [self._ids[char] for char in characters if char in self._ids], self._merges
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids. A byte-level decoder restores the text; with no decoder, tokens are joined by spaces."""
        in_vocab = (ids >= 0) & (ids < len(self._strings))
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = np.append(0, in_vocab.cumsum())[offsets]
        separator = pa.scalar(b"" if self._byte_level else b" ")
        joined = pc.binary_join(
            to_list_array(self._strings.take(ids), offsets), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _strings_by_id(self) -> pa.BinaryArray:
        unicode_to_byte = _byte_alphabet()
        strings = {
            token_id: (
                token.translate(unicode_to_byte).encode("latin-1")
                if self._byte_level
                else token.encode()
            )
            for token, token_id in self._ids.items()
        }
        strings |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        return pa.array(
            [strings.get(token_id, b"") for token_id in range(max(strings) + 1)],
            pa.binary(),
        )


class BpeCodec(ChunkEncoder):
    """BPE encoder based on :func:`merge_symbols`. Special tokens that appear in the text map to their own ids."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.vocabulary = Vocabulary(json.loads(definition))
        special_tokens = sorted(self.vocabulary.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def encode_chunks(self, chunks: Sequence[str]) -> Iterator[list[int]]:
        return map(self._ids, chunks)

    def _ids(self, chunk: str) -> list[int]:
        ids = []
        for i, part in enumerate(self._special_pattern.split(chunk)):
            if i % 2:
                ids.append(self.vocabulary.special[part])
            else:
                for word in self._words(part):
                    ids += self.vocabulary.encode_word(word)
        return ids

    def _words(self, text: str) -> list[str]:
        normalizer = self.library.normalizer
        pre_tokens = self.library.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return [word for word, _ in pre_tokens]


def encode(
    documents: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document in full and return ``doc_id, ids``, plus the ``decoded`` text if ``round_trip`` is set.

    Null or empty text yields an empty id array. Rows are processed independently, without a shuffle: duplicate rows
    and null document ids are preserved, empty input yields an empty result, and other columns are ignored.
    """
    get_codec = BpeCodec.shared(documents.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            ids, offsets = get_codec().encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "ids": to_list_array(ids, offsets)}
            if round_trip:
                columns["decoded"] = get_codec().vocabulary.decode(ids, offsets)
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, schema
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, decoded``.

    Unknown and null token ids are skipped. A null array yields an empty string.
    """
    get_codec = BpeCodec.shared(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_size(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(),
                IDS_PER_BATCH,
            ):
                texts = get_codec().vocabulary.decode(
                    *flatten_list_array(batch["ids"][start:stop])
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "decoded": texts}
                )

    compacted_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.array_compact("ids").alias("ids")
    )
    return compacted_df.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def _byte_alphabet() -> dict[int, int]:
    """Return a translation table from placeholder code points to the bytes they represent.

    Byte-level vocabularies store printable bytes as themselves and map the rest to code points starting at U+0100.
    """
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {0x100 + i: byte for i, byte in enumerate(unprintable)}
