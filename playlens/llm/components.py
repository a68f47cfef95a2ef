"""Connected components by iterative local contraction (based on Łącki, Mirrokni and Włodarczyk, 2018).

Each task computes the components of its own edges. Nodes that appear in several tasks bridge those local components,
and the bridge edges form the smaller graph for the next iteration. Random priorities shrink the graph by a constant
factor in expectation, even for a chain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import chance
from playlens.operators import skew
from playlens.session import materialize_as_parquet

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return ``node, component`` for each node in the two ``bigint`` columns of ``edges``.

    Each component is identified by one of its nodes.
    """
    # Materialize before the shuffle: a retried task may receive different edges and choose different roots.
    local_roots = materialize_as_parquet(
        edges.mapInArrow(_contract_edges, "node bigint, root bigint")
    )
    root_priorities = F.transform(
        "roots",
        lambda root: F.struct(chance.random_int64(root, depth), root.alias("root")),
    )
    roots_by_node = local_roots.groupBy("node").agg(
        F.collect_set("root").alias("roots")
    )
    labelled = materialize_as_parquet(
        roots_by_node.withColumn("component", F.array_min(root_priorities)["root"])
    )

    bridges = labelled.select("component", F.explode("roots").alias("root")).filter(
        "root != component"
    )
    n_bridges = bridges.count()
    if n_bridges == 0:
        return labelled.drop("roots")
    n_partitions = math.ceil(n_bridges / EDGES_PER_TASK)
    merged = connected_components(
        bridges.distinct().repartitionByRange(n_partitions, "component", "root"),
        depth + 1,
    )
    relabelled = skew.join_lookup_tables(
        labelled.drop("roots"),
        "node",
        {"component": merged.toDF("component", "merged")},
        "left",
    )
    return materialize_as_parquet(
        relabelled.select("node", F.coalesce("merged", "component").alias("component"))
    )


def find_local_roots(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and, for each, the smallest node in its component.

    Edge ``i`` connects ``endpoints[0][i]`` and ``endpoints[1][i]``.
    """
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < 2 * EDGES_PER_TASK
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        yield pa.record_batch(list(find_local_roots(endpoints)), ["node", "root"])
