"""Group near-duplicate documents. Two documents are linked if they meet the similarity threshold.

1. Blocks exchange fingerprints to estimate each shingle's document frequency. A shingle unique to one document needs
   no posting list, and a document with too many unique shingles cannot have any links.
2. The remaining documents are indexed in shards. Two leaders (representative documents) per prefix shingle query the
   index, which connects nearly all of a group at a cost linear in its size.
3. For each prefix shingle, the documents outside its largest component also query the index. Every missing link has
   such a document as an endpoint, so the components match those of an all-pairs comparison.

Shingles are compared by 64-bit hash: for two million-word documents, the collision probability is below 1e-7.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import chance
from playlens.llm import components
from playlens.llm.batches import to_list_array, sizes_to_offsets
from playlens.llm.blocks import DocumentBlocks, cogroup_by_block, first_document
from playlens.llm.exchange import Exchange
from playlens.llm.jaccard.shards import CANDIDATE_CONDITION, ShardedIndex
from playlens.llm.jaccard.shingles import Similarity, shingle_sets
from playlens.operators import skew
from playlens.session import materialize_as_parquet

_BYTES_PER_WORD = 6
_SHINGLE_SETS_SCHEMA = "document_row bigint, doc_id bigint, n_shingles bigint, prefix_length int, shingles array<bigint>"


def near_copy_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row; ``component_id`` is the smallest id in its component.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. No pairs are emitted, but
    unlike grouping alone, counting takes time proportional to the number of pairs.

    Texts are compared in full. A text that is null or has no words has an empty shingle set and no links. Rows with
    null or duplicate ids are treated as ordinary documents, and a component with only null ids has a null id. Other
    columns are ignored, and empty input produces an empty result.
    """
    shingled = _shared_shingles(
        DocumentBlocks(documents.select("doc_id", "text")), similarity
    )
    index = ShardedIndex(shingled.filter("prefix_length > 0"), similarity)
    grouped = _with_first_document(index).withColumn(
        "component_id", F.col("first.doc_id")
    )
    singletons = shingled.filter("prefix_length = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    if count_links:
        grouped = grouped.join(
            index.link_counts(index.routes(index.prefixes(index.shards.rows))),
            "row_id",
            "left",
        )
        grouped = grouped.fillna({"n_links": 0})
        singletons = singletons.withColumn("n_links", F.lit(0).cast("bigint"))
    return singletons.unionByName(grouped.select(singletons.columns))


def deduplicate(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Exactly one row is kept in a tie."""
    blocks = DocumentBlocks(documents)
    index = ShardedIndex(
        _shared_shingles(blocks, similarity).filter("prefix_length > 0"), similarity
    )
    duplicates = _with_first_document(index).filter(
        F.col("document_row") != F.col("first.row_id")
    )
    return blocks.without(duplicates.select(F.col("document_row").alias("row_id")))


def _shared_shingles(blocks: DocumentBlocks, similarity: Similarity) -> DataFrame:
    """Return each document's potentially shared shingles, rarest first, or an empty array if too few for a link."""
    texts = blocks.rows.select("block", "row_id", "document.doc_id", "document.text")
    n_bytes = blocks.rows.agg(F.sum("n_bytes")).first()[0] or 0
    exchange = Exchange.sized_for(texts.sparkSession, n_bytes // _BYTES_PER_WORD)

    def get_hashes(block: pa.Table) -> np.ndarray:
        return shingle_sets(block, similarity.words)[0]

    def filter_shared_shingles(responses: pa.Table, block: pa.Table) -> pa.Table:
        hashes, sizes = shingle_sets(block, similarity.words)
        grades = exchange.grades(hashes, responses)
        doc_indices = np.arange(len(sizes)).repeat(sizes)
        n_shared = np.bincount(doc_indices[grades > 0], minlength=len(sizes))
        prefix_length = np.clip(
            n_shared - similarity.least_overlap(sizes) + 1, 0, n_shared
        )
        selected = np.flatnonzero((grades > 0) & (prefix_length > 0)[doc_indices])
        selected = selected[np.lexsort((grades[selected], doc_indices[selected]))]
        return pa.table(
            {
                "document_row": block["row_id"],
                "doc_id": block["doc_id"].cast(pa.int64()),
                "n_shingles": sizes,
                "prefix_length": prefix_length.astype(np.int32),
                "shingles": to_list_array(
                    hashes[selected].view(np.int64),
                    sizes_to_offsets(n_shared * (prefix_length > 0)),
                ),
            }
        )

    return materialize_as_parquet(
        cogroup_by_block(
            exchange.answers(texts, get_hashes),
            texts,
            filter_shared_shingles,
            _SHINGLE_SETS_SCHEMA,
        )
    )


def _with_first_document(index: ShardedIndex) -> DataFrame:
    """Compute connected components and return each indexed document with the ``first`` document of its component."""
    unlinked = index.shards.rows.withColumn("component", F.col("row_id"))
    initial_components = components.connected_components(
        materialize_as_parquet(index.spanning_links(unlinked, _leader_routes(index)))
    )
    labelled = _label_components(index, initial_components)
    missing_links = materialize_as_parquet(
        index.spanning_links(labelled, _outsider_routes(index, labelled))
    )
    if not missing_links.isEmpty():
        labelled = _label_components(
            index,
            components.connected_components(initial_components.union(missing_links)),
        )

    members = materialize_as_parquet(
        labelled.select("row_id", "document_row", "doc_id", "n_shingles", "component")
    )
    by_component = members.withColumn("row_id", F.col("document_row")).groupBy(
        "component"
    )
    return skew.join_lookup_tables(
        members,
        "row_id",
        {
            "component": materialize_as_parquet(
                by_component.agg(first_document().alias("first"))
            )
        },
    )


def _label_components(index: ShardedIndex, node_components: DataFrame) -> DataFrame:
    rows = index.shards.attach(
        node_components.withColumnRenamed("node", "row_id"), "component"
    )
    return rows.withColumn("component", F.coalesce("component", "row_id"))


def _leader_routes(index: ShardedIndex) -> DataFrame:
    """Return shard routes for two leaders per prefix shingle.

    One has the lowest share of unique shingles, so it is likely the original. The other is sampled at random to
    represent a typical document.
    """
    random_priority = chance.uniform(F.col("row_id"), chance.DEFAULT_SEED)
    unique_permille = F.floor(1000 * (1 - F.col("n_listed") / F.col("n_shingles")))
    leaders = F.array(
        F.min_by("row_id", unique_permille + random_priority),
        F.min_by("row_id", random_priority),
    )
    by_shingle = (
        index.prefixes(index.shards.rows)
        .groupBy("shingle")
        .agg(leaders.alias("leaders"))
    )
    leader_shards = by_shingle.join(index.directory(), "shingle").select(
        "leaders", "block"
    )
    return leader_shards.select(
        F.explode("leaders").alias("row_id"), "block"
    ).distinct()


def _outsider_routes(index: ShardedIndex, labelled: DataFrame) -> DataFrame:
    prefixes = index.prefixes(labelled, "component")
    size_bounds = F.min("smallest").alias("smallest"), F.max("widest").alias("widest")
    multi_component_shingles = materialize_as_parquet(
        prefixes.withColumnsRenamed({"n_shingles": "smallest", "reach": "widest"})
        .groupBy("shingle", "component")
        .agg(F.count("*").alias("n_holders"), *size_bounds)
        .groupBy("shingle")
        .agg(
            F.max_by("component", "n_holders").alias("largest"),
            F.count("*").alias("n_components"),
            *size_bounds,
        )
        .filter("n_components > 1")
    )
    candidates = skew.join_lookup_tables(
        prefixes, "row_id", {"shingle": multi_component_shingles}
    )
    return index.routes(
        candidates.filter(f"component != largest AND {CANDIDATE_CONDITION}")
    )
