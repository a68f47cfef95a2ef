"""Bucketed storage that lets large rows be joined without shuffling them.

Rows are written once, without a shuffle, as size-bounded blocks in a bucketed table in the shared scratch directory.
Joins and cogroups on ``block`` then shuffle only the other side. Each row gets a stable ``row_id``, so a task
retried after executor loss sees the same block, and rows without a unique key can still be distinguished.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.corpus import text_or_empty
from playlens.session import estimate_size_bytes, parallelism, new_scratch_path

TEXT_BYTES_PER_BLOCK = 16 * 2**20
INPUT_BYTES_PER_TASK = 128 * 2**20

# Spark's limit on the number of buckets.
MAX_TASKS = 100_000

# A row id packs the writer's partition id, the block index within the partition, and the slot within the block.
_BLOCK_BITS = _SLOT_BITS = 16
_MAX_TASKS_PER_FILE = 64


def estimate_num_tasks(rows: DataFrame) -> int:
    """Estimate a task count from input size, capped by file count because Spark greatly overestimates join sizes."""
    num_tasks = math.ceil(estimate_size_bytes(rows) / INPUT_BYTES_PER_TASK)
    num_tasks = min(num_tasks, _MAX_TASKS_PER_FILE * len(rows.inputFiles()))
    return min(max(parallelism(rows.sparkSession), num_tasks), MAX_TASKS)


class Blocks:
    """A bucketed copy of ``rows`` with added ``block`` and ``row_id`` columns.

    The total ``weight`` of each block, excluding its last row, is below ``capacity``.
    """

    def __init__(self, rows: DataFrame, weight: Column, capacity: int) -> None:
        spark = rows.sparkSession
        table_name = f"playlens_blocks_{uuid.uuid4().hex}"
        indexed_df = rows.withColumn("row_id", _row_ids(weight, capacity)).withColumn(
            "block", _block_id()
        )
        writer = indexed_df.write.bucketBy(estimate_num_tasks(rows), "block")
        writer.saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark), compression="zstd"
        )
        self.rows = spark.table(table_name)
        # Safe to drop: the plan retains the bucket spec, and dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE {table_name}")

    def attach(self, values_df: DataFrame, name: str) -> DataFrame:
        """Left join column ``name`` from ``values_df``, which must have at most one row per ``row_id``."""
        entries = F.col("entries")
        null_value = F.lit(None).cast(values_df.schema[name].dataType)

        def pad_missing_slots(entry: Column, i: Column) -> Column:
            num_missing = entry["slot"] - F.coalesce(
                F.get(entries, i - 1)["slot"] + 1, F.lit(0)
            )
            return F.concat(
                F.array_repeat(null_value, num_missing), F.array(entry[name])
            )

        lookup_df = (
            values_df.groupBy(_block_id().alias("block"))
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(_slot().alias("slot"), name))
                ).alias("entries")
            )
            .select(
                "block", F.flatten(F.transform(entries, pad_missing_slots)).alias(name)
            )
        )
        return self.rows.join(
            lookup_df.hint("shuffle_hash"), "block", "left"
        ).withColumn(name, F.get(name, _slot()))


class DocumentBlocks(Blocks):
    """Blocks of documents, with ``n_bytes`` and any ``derived`` columns.

    The original columns are nested in a ``document`` struct to avoid name collisions.
    """

    def __init__(self, documents: DataFrame, **derived: Column) -> None:
        columns = {
            "document": F.struct("*"),
            "n_bytes": F.octet_length(text_or_empty()),
            **derived,
        }
        rows = documents.select(
            *(column.alias(name) for name, column in columns.items())
        )
        super().__init__(rows, F.col("n_bytes"), TEXT_BYTES_PER_BLOCK)

    def without(self, dropped_df: DataFrame) -> DataFrame:
        """Return the documents whose ``row_id`` is not in ``dropped_df``, with their original columns."""
        flagged_df = self.attach(
            dropped_df.select("row_id", F.lit(True).alias("is_dropped")), "is_dropped"
        )
        return flagged_df.filter(F.col("is_dropped").isNull()).select("document.*")


def cogroup_by_block(
    messages: DataFrame,
    rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``messages`` and ``rows`` by ``block`` and apply ``func`` to each group. Either side may be empty."""
    # Both sides may come from the same table, so re-alias the columns to avoid ambiguous references in the cogroup.
    aliased_df = rows.toDF(*rows.columns)
    return (
        messages.groupBy("block")
        .cogroup(aliased_df.groupBy("block"))
        .applyInArrow(func, schema)
    )


def first_document() -> Column:
    """Return an aggregate selecting the ``doc_id`` and ``row_id`` of a row with the smallest id, nulls last."""
    return F.min(
        F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_id")
    )


def _block_id() -> Column:
    return F.shiftright("row_id", _SLOT_BITS)


def _slot() -> Column:
    return (F.col("row_id") % 2**_SLOT_BITS).cast("int")


def _row_ids(weight: Column, capacity: int) -> Column:
    @F.arrow_udf("bigint")
    def assign_row_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = TaskContext.get().partitionId() << _BLOCK_BITS
        slot = 0
        block_weight = 0
        for weights in batches:
            row_ids = np.empty(len(weights), np.int64)
            for i, row_weight in enumerate(weights.to_numpy().tolist()):
                if block_weight >= capacity or slot == 2**_SLOT_BITS:
                    block, slot, block_weight = block + 1, 0, 0
                row_ids[i] = (block << _SLOT_BITS) + slot
                slot = slot + 1
                block_weight = block_weight + row_weight
            yield pa.array(row_ids)

    return assign_row_ids.asNondeterministic()(weight)
