"""Fixity audits of replicated WARC archives using Merkle trees.

Each file has one tree: leaves hash the records as stored, and each internal node hashes, in order, the children that
start within its offset range. An audit compares the replicas' roots and descends only into mismatched subtrees. A tree
saved when the archive was created can act as another replica and break a tie between two copies.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Generator, Iterable, Iterator, Mapping
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from playlens.llm import warc
from playlens.operators.skew import broadcast_if_small
from playlens.schemas import INT, LONG, TEXT, record
from playlens.session import new_scratch_path, materialize_as_parquet

logger = logging.getLogger(__name__)

# A node at each level spans 2^n byte offsets: a single record's offset, 256 KiB, 16 MiB, and the whole file.
SPAN_BITS = (0, 18, 24, 62)

TREE = record(
    file=TEXT, offset=LONG, length=LONG, record_id=TEXT, digest=BinaryType(), level=INT
)

_NODES_PER_BATCH = 10_000
_LONGEST_FILE_NAME = 255


def build_merkle_trees(
    spark: SparkSession, archive: str, path: str | None = None
) -> DataFrame:
    """Build a Merkle tree per archive file and write the trees to ``path`` (which must not exist) or a scratch path."""
    schema = to_arrow_schema(TREE)

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            nodes = _build_subtree(
                warc.records(archive, file_name), len(SPAN_BITS) - 1, 0
            )
            while rows := [
                (file_name, *node) for node in islice(nodes, _NODES_PER_BATCH)
            ]:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=schema
                )

    path = path or new_scratch_path(spark)
    warc.list_files(spark, archive).mapInArrow(hash_files, TREE).write.partitionBy(
        "level"
    ).parquet(path)
    return read_merkle_trees(spark, path)


def read_merkle_trees(spark: SparkSession, path: str) -> DataFrame:
    """Read saved trees. They are partitioned by level, so comparing roots scans only the root partition."""
    return spark.read.schema(TREE).parquet(path)


def audit_replicas(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``replica, file, offset, length, record_id, problem, sound_replicas`` for each bad record in a replica.

    ``trees`` maps replica names to their trees. At each offset, the version held by a strict majority is treated as
    correct and supplies the record metadata; other replicas get a ``problem`` of ``altered``, ``missing`` or
    ``unexpected``. Without a majority, all replicas are ``disputed``. An absent or empty file is missing all its
    records, and inserting or deleting bytes shifts all later records. The result is empty if the replicas match or are
    all empty.
    """
    nodes = reduce(
        DataFrame.unionByName,
        (tree.withColumn("replica", F.lit(name)) for name, tree in trees.items()),
    )
    *lower_levels, root_level = range(len(SPAN_BITS))
    mismatches = _find_mismatched_nodes(
        nodes.where(F.col("level") == root_level), len(trees)
    )
    for level in reversed(lower_levels):
        parents = materialize_as_parquet(
            mismatches.select("file", F.col("offset").alias("parent"))
        )
        n_parents = parents.count()
        logger.info("%d nodes of level %d differ", n_parents, level + 1)
        if n_parents == 0:
            return _classify_mismatches(mismatches.limit(0), list(trees))
        parent_offset = F.shiftleft(
            F.shiftright("offset", SPAN_BITS[level + 1]), SPAN_BITS[level + 1]
        )
        children = nodes.where(F.col("level") == level).withColumn(
            "parent", parent_offset
        )
        parents = broadcast_if_small(parents, n_parents, 2 * _LONGEST_FILE_NAME)
        mismatches = _find_mismatched_nodes(
            children.join(parents, ["file", "parent"], "left_semi"), len(trees)
        )
    return _classify_mismatches(mismatches, list(trees))


def _build_subtree(
    records: Iterable[warc.Record], level: int, offset: int
) -> Generator[tuple, None, warc.Record]:
    """Yield each node of the subtree over ``records`` with its level, and return the subtree's root."""
    if level == 0:
        (node,) = records
    else:
        digest = hashlib.sha256(bytes([level]))
        length = 0
        bits = SPAN_BITS[level - 1]
        for start, group in groupby(records, lambda leaf: leaf.offset >> bits << bits):
            child = yield from _build_subtree(group, level - 1, start)
            digest.update(start.to_bytes(8) + child.digest)
            length += child.length
        node = warc.Record(offset, length, None, digest.digest())
    yield (*node, level)
    return node


def _find_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return ``file, offset, versions`` for nodes that differ between replicas or are missing from some."""
    versions = F.collect_list(
        F.struct("replica", "digest", "length", "record_id")
    ).alias("versions")
    node_versions = nodes.groupBy("file", "offset").agg(versions)
    return node_versions.where(
        (F.size("versions") < n_replicas)
        | (F.size(F.array_distinct("versions.digest")) > 1)
    )


def _classify_mismatches(mismatches: DataFrame, replicas: list[str]) -> DataFrame:
    by_replica = F.col("held")

    def has_majority(name: str) -> Column:
        votes = sum(
            by_replica[other]["digest"]
            .eqNullSafe(by_replica[name]["digest"])
            .cast("int")
            for other in replicas
        )
        return 2 * votes > len(replicas)

    actual = by_replica[F.col("replica")]
    expected = by_replica[F.get("sound_replicas", 0)]
    problem = (
        F.when(F.size("sound_replicas") == 0, "disputed")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("altered")
    )
    return (
        mismatches.withColumn("held", F.map_from_arrays("versions.replica", "versions"))
        .withColumn(
            "sound_replicas",
            F.array_compact(F.array(*(F.when(has_majority(r), r) for r in replicas))),
        )
        .withColumn(
            "replica", F.explode(F.array_except(F.lit(replicas), "sound_replicas"))
        )
        .withColumns({"described": F.coalesce(expected, actual), "problem": problem})
        .select(
            "replica",
            "file",
            "offset",
            "described.length",
            "described.record_id",
            "problem",
            "sound_replicas",
        )
    )
