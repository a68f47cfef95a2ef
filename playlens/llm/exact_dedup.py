"""Exact deduplication using a fingerprint exchange, so that only the text of duplicate candidates is shuffled.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. Each duplicate
group keeps the row with the smallest ``doc_id``. Null ids sort last, and exactly one row is kept in a tie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.blocks import DocumentBlocks, cogroup_by_block, first_document
from playlens.llm.corpus import text_or_empty
from playlens.llm.exchange import Exchange
from playlens.operators import skew
from playlens.session import materialize_as_parquet

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    The digest is computed on the normalised text. Texts are compared in full, other columns are ignored, and empty
    input produces an empty result.
    """
    blocks = _build_hashed_blocks(documents.select("doc_id", "text"))
    flagged = _flag_duplicate_candidates(blocks)
    singleton_columns = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("bigint"),
        "kept": F.lit(True),
    }
    columns = ["doc_id", *singleton_columns, "text_sha256"]
    singletons = flagged.filter(F.col("is_suspect").isNull()).withColumns(
        singleton_columns
    )
    return singletons.select(columns).unionByName(
        _verify_candidates(flagged.filter("is_suspect")).select(columns)
    )


def deduplicate(documents: DataFrame) -> DataFrame:
    """Drop exact duplicates, preserving all input columns regardless of their names."""
    blocks = _build_hashed_blocks(documents)
    return blocks.without(
        _verify_candidates(
            _flag_duplicate_candidates(blocks).filter("is_suspect")
        ).filter("NOT kept")
    )


def _normalise_whitespace(column_name: str) -> Column:
    return F.regexp_replace(text_or_empty(column_name), _IRREGULAR_WHITESPACE, " ")


def _build_hashed_blocks(documents: DataFrame) -> DocumentBlocks:
    return DocumentBlocks(
        documents, text_sha256=F.sha2(_normalise_whitespace("text"), 256)
    )


def _flag_duplicate_candidates(blocks: DocumentBlocks) -> DataFrame:
    """Add ``doc_id`` and ``is_suspect``, which is true if the row's fingerprint is repeated and null otherwise."""
    hashed = blocks.rows.select(
        "block", "row_id", F.xxhash64("text_sha256").alias("hash")
    )
    exchange = Exchange.sized_for(hashed.sparkSession, hashed.count())

    def get_hashes(block: pa.Table) -> np.ndarray:
        return block["hash"].to_numpy().view(np.uint64)

    def select_candidates(responses: pa.Table, block: pa.Table) -> pa.Table:
        return block.select(["row_id"]).filter(
            exchange.grades(get_hashes(block), responses) > 0
        )

    candidates = materialize_as_parquet(
        cogroup_by_block(
            exchange.answers(hashed, get_hashes),
            hashed,
            select_candidates,
            "row_id bigint",
        )
    )
    flagged = blocks.attach(
        candidates.withColumn("is_suspect", F.lit(True)), "is_suspect"
    )
    return flagged.withColumn("doc_id", F.col("document.doc_id"))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Confirm duplicates by grouping candidates on their normalised text.

    With partial aggregation, each task shuffles a distinct text only once. The results are joined back on the digest.
    """
    by_text = candidates.groupBy(
        "text_sha256", _normalise_whitespace("document.text").alias("bytes")
    )
    groups = materialize_as_parquet(
        by_text.agg(
            first_document().alias("first"), F.count("*").alias("group_size")
        ).drop("bytes")
    )
    members = skew.join_lookup_tables(
        materialize_as_parquet(candidates.select("row_id", "doc_id", "text_sha256")),
        "row_id",
        {"text_sha256": groups},
    )
    return members.withColumns(
        {
            "keep_id": F.col("first.doc_id"),
            "kept": F.col("row_id") == F.col("first.row_id"),
        }
    )
