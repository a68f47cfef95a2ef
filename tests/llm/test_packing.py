"""Test bin completion against exhaustive search and sequence packing with an exact round trip."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest

from playlens.llm import bin_completion, packing, queries
from playlens.llm.queries import BYTE_TOKENIZER
from playlens.llm.tokens import resolve_tokenizer_path
from tests.llm.samples import (
    to_multiset,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    read_document_texts,
    add_conflicting_columns,
)


def compute_min_bins(lengths, capacity):
    """Return the optimal bin count using bitmask DP, minimising (bin count, last bin load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        candidates = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in candidates
            )
        )
    return best[-1][0]


def split_into_token_chunks(text, capacity):
    ids = [*encode_with_reference_tokenizer(BYTE_TOKENIZER, text), 0]
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


def assert_valid_packing(bins, lengths, capacity):
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(items) <= capacity for items in bins
    )


def test_bin_completion_is_optimal_and_sometimes_beats_best_fit():
    rng = random.Random(1)
    n_improved = 0
    n_above_bound = 0
    for _ in range(400):
        capacity = rng.choice([12, 30, 100])
        lengths = [
            rng.randint(capacity // 6, capacity * 3 // 5)
            for _ in range(rng.randint(1, 10))
        ]
        bins = bin_completion.pack_bins(lengths, capacity)
        bound = bin_completion.lower_bound(lengths, capacity)
        assert_valid_packing(bins, lengths, capacity)
        assert bound <= len(bins) == compute_min_bins(lengths, capacity)
        n_improved += len(bins) < len(bin_completion.best_fit(lengths, capacity))
        n_above_bound += len(bins) > bound
    assert n_improved and n_above_bound


@pytest.mark.parametrize("effort", [0, 300, 200_000])
@pytest.mark.parametrize(
    "sizes", [range(1, 4), range(2, 300, 2), range(500, 900), range(1, 2049)]
)
def test_limited_search_budget_is_never_worse_than_best_fit(effort, sizes):
    lengths = random.Random(2).choices(sizes, k=3000)
    bins = bin_completion.pack_bins(lengths, 2048, effort)
    assert_valid_packing(bins, lengths, 2048)
    assert len(bins) <= len(bin_completion.best_fit(lengths, 2048))


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_chunks_match_reference_split_and_are_packed_contiguously(spark, data_dir):
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (doc_id, chunk_index, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, text in read_document_texts(data_dir)
        for chunk_index, (start, ids) in enumerate(split_into_token_chunks(text, 2048))
    )
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= 2048
    assert len(sequences) <= 1.01 * math.ceil(
        sum(row.length for row in packed_rows) / 2048
    )


def test_sequences_from_multiple_pools_contain_every_chunk(spark, like_a_cluster):
    rows = [
        (7, None) if n % 3 == 0 else (n, generate_text(n, n % 40)) for n in range(300)
    ]
    packed_df = packing.pack(
        add_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        32,
        keep_ids=True,
    )
    sequences = packing.sequences(packed_df).collect()
    assert (
        len({row.sequence_id >> 32 for row in sequences}) > 3
        and max(len(row.ids) for row in sequences) == 32
    )
    assert to_multiset(
        (doc_id, *ids)
        for row in sequences
        for doc_id, ids in zip(row.doc_ids, np.split(row.ids, row.offsets[1:]))
    ) == to_multiset(
        (doc_id, *ids)
        for doc_id, text in rows
        for _, ids in split_into_token_chunks(text, 32)
    )
