"""Store token ids as ORC files in document order.

A store is a directory with two tables. ``tokens`` has one row per document, with ids stored as a run-length encoded
integer stream. Its stripes are read in parallel, and row indexes and Bloom filters on ``doc_id`` enable data skipping.
``parts`` has one row per written partition with its global token offset; it is written last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.llm.batches import to_list_array, limit_batch_size, flatten_list_array
from playlens.llm.blocks import estimate_num_tasks
from playlens.llm.tokens import END_ID, LibraryEncoder, compute_checksums
from playlens.sources.files import create_small_df

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
)

# The number of tasks is capped, so this table stays small enough to collect and broadcast.
_PARTS_SCHEMA = "part int, part_start bigint"


@dataclass(frozen=True)
class StorageLayout:
    """ORC writer settings. Reads parallelize by stripe and skip data by row group of ``rows_per_index_entry`` rows."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each full text, append ``end_id`` and write a new store at ``path``, sorted by ascending ``doc_id``.

    Null or empty text is stored as just ``end_id``. Null document ids sort first. Rows with duplicate ids are all
    kept, ordered by a hash of their text. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    get_encoder = LibraryEncoder.shared(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in limit_batch_size(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        batch.num_rows, TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    # Sort before tokenizing: texts are smaller than their token ids, and range partitioning reads its input twice.
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(
        estimate_num_tasks(texts), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).save(f"{path}/tokens", "orc")

    part_sizes = sorted(_tokens(spark, path).groupBy("part").sum("n_tokens").collect())
    part_offsets = zip(
        (part for part, _ in part_sizes),
        accumulate((size for _, size in part_sizes), initial=0),
    )
    create_small_df(
        spark, list(part_offsets), StructType.fromDDL(_PARTS_SCHEMA)
    ).coalesce(1).write.orc(f"{path}/parts")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id, start, n_tokens, ids``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is pruned unless selected.
    """
    with_offsets = _tokens(spark, path).join(
        F.broadcast(spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts")), "part"
    )
    return with_offsets.select(
        "doc_id",
        (F.col("part_start") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        "ids",
    )


def read_by_doc_ids(
    spark: SparkSession, path: str, doc_ids: Sequence[int]
) -> DataFrame:
    """Read the rows for the given document ids."""
    return read(spark, path).filter(F.col("doc_id").isin(list(doc_ids)))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids packed as little-endian uint32."""

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("ids").append_column(
                "ids_crc32",
                pa.array(compute_checksums(*flatten_list_array(batch["ids"]))),
            )

    return tokens.mapInArrow(
        checksum_batches,
        tokens.drop("ids").withColumn("ids_crc32", F.lit(None).cast("bigint")).schema,
    )


def _tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
