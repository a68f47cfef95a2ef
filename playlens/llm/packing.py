"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces are randomly partitioned into pools of bounded size, so each pool reflects the corpus's length distribution
regardless of source. Each pool is then packed with the bin completion algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import chance
from playlens.llm import bin_completion
from playlens.llm.batches import (
    to_list_array,
    limit_batch_size,
    sizes_to_offsets,
    positions_within_groups,
)
from playlens.llm.tokens import END_ID, LibraryEncoder, compute_checksums
from playlens.session import materialize_as_parquet

CAPACITY = 2048
PIECES_PER_POOL = 16_384

# Search budget per pool, in steps: a per-piece allowance plus a fixed base so that small pools can be solved.
EFFORT_PER_PIECE = 40
BASE_EFFORT = 100_000


def cut(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32`` for each piece, plus ``ids`` if ``keep_ids`` is set.

    The full text is encoded and ``end_id`` is appended, so a null or empty text yields only that token. Only the first
    piece can be shorter than ``capacity``. Null or duplicate document IDs get no special handling, and other columns
    are ignored.
    """
    encoder = LibraryEncoder.shared(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            ids, offsets = encoder().encode(batch["text"], end_id)
            n_full, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            doc_indices = np.arange(batch.num_rows).repeat(n_full + 1)
            piece_indices = positions_within_groups(n_full + 1)
            lengths = np.where(piece_indices == 0, remainder[doc_indices] + 1, capacity)
            boundaries = sizes_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": boundaries[:-1] - offsets[doc_indices],
                "length": lengths,
                "ids_crc32": compute_checksums(ids, boundaries),
            }
            yield pa.record_batch(
                columns | ({"ids": to_list_array(ids, boundaries)} if keep_ids else {})
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_and_split, f"{schema}, ids array<int>" if keep_ids else schema
    )


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    keep_ids: bool = False,
) -> DataFrame:
    """Assign each piece from :func:`cut` a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Pieces of equal length are assigned in input order. Empty input gives empty output.
    """
    pieces = cut(documents, tokenizer_path, capacity, end_id, keep_ids)
    numbered = materialize_as_parquet(
        pieces.withColumn("piece_no", F.monotonically_increasing_id())
    )
    n_pools = max(math.ceil(numbered.count() / PIECES_PER_POOL), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "ascending"), ("piece_no", "ascending")])
        bins = bin_completion.pack_bins(
            pool["length"].to_pylist(),
            capacity,
            BASE_EFFORT + EFFORT_PER_PIECE * len(pool),
        )
        first_sequence_id = pool["pool"][0].as_py() << 32
        assignments = sorted(
            (length, sequence_id, offset)
            for sequence_id, lengths in enumerate(bins, first_sequence_id)
            for length, offset in zip(lengths, accumulate(lengths, initial=0))
        )
        _, sequence_ids, offsets = map(pa.array, zip(*assignments, strict=True))
        packed = pool.drop_columns(["piece_no", "pool"]).append_column(
            "sequence_id", sequence_ids
        )
        return packed.append_column("offset", offsets)

    schema = pieces.withColumns(
        dict.fromkeys(("sequence_id", "offset"), F.lit(None).cast("bigint"))
    ).schema
    pooled = numbered.withColumn(
        "pool", chance.random_index(n_pools, F.col("piece_no"), chance.DEFAULT_SEED)
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """Assemble pieces packed with ``keep_ids`` into ``sequence_id, doc_ids, offsets, ids`` rows."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id", "pieces.doc_id", "pieces.offset", F.flatten("pieces.ids")
        )
        .toDF("sequence_id", "doc_ids", "offsets", "ids")
    )
