"""Readers and writers for input tables, raw text files and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.operators.ordering import ROW_BITS, number_rows, row_index_in_partition
from playlens.operators.skew import broadcast_if_small
from playlens.schemas import TRIPLET_CSV_HEADER, TRIPLET_FIELDS, TableSpec
from playlens.sources.folders import Folder

TABLE_FORMATS = ("parquet", "orc", "json")
RAW_SUFFIXES = ("txt", "tsv", "csv")

# RFC 4180 with whitespace trimming disabled, so that every value survives a round trip.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted values may contain newlines, so CSV files are not splittable and must stay small.
CSV_RECORDS_PER_FILE = 1_000_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as job counters."""
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], schema.fieldNames()), schema
    )


@dataclass(frozen=True)
class InputTable:
    """An input table stored as a file or directory named ``<name>.parquet``, ``.orc`` or ``.json``.

    A table of numbered lines may also be stored as raw text in ``<name>.txt``, ``.tsv`` or ``.csv``.
    """

    spec: TableSpec
    source: Folder
    suffix: str

    @classmethod
    def find(cls, folder: Folder, spec: TableSpec) -> InputTable | None:
        is_line_table = len(spec.schema) == 2 and spec.schema[0].name == "line_no"
        suffixes = TABLE_FORMATS + RAW_SUFFIXES if is_line_table else TABLE_FORMATS
        candidates = (
            cls(spec, folder / f"{spec.name}.{suffix}", suffix) for suffix in suffixes
        )
        return next((table for table in candidates if table.source.exists()), None)

    def read(self) -> DataFrame:
        if self.suffix in RAW_SUFFIXES:
            return read_lines(self.source).toDF(*self.spec.schema.fieldNames())
        return self.source.spark.read.load(
            self.source.path, self.suffix, self.spec.schema
        )

    def stream(self, max_files_per_trigger: int) -> DataFrame:
        """Stream existing and newly arriving files from the source directory."""
        reader = self.source.spark.readStream.option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        return reader.load(self.source.path, self.suffix, self.spec.schema)


def read_lines(source: Folder) -> DataFrame:
    """Read a text file, or a directory's files in name order, as ``line_no, line_text``.

    ``line_no`` follows file order but is not consecutive. Only the file splits are sorted, not the text.
    """
    split_cols = ["file_path", "file_block_start"]
    lines = source.spark.read.text(source.path).select(
        "value", *(f"_metadata.{name}" for name in split_cols)
    )
    splits = number_rows(
        lines.select(split_cols).distinct(), split_cols, "split_no", start=0
    )
    n_splits, max_path_bytes = splits.agg(
        F.count("*"), F.max(F.octet_length("file_path"))
    ).first()
    return (
        lines.withColumn("row_no", row_index_in_partition() + 1)
        .join(broadcast_if_small(splits, n_splits, max_path_bytes or 0), split_cols)
        .select(
            (F.shiftleft("split_no", ROW_BITS) + F.col("row_no")).alias("line_no"),
            "value",
        )
        .withColumnRenamed("value", "line_text")
    )


def write_triplet_csv(triplets: DataFrame, target: Folder, header: bool = True) -> None:
    """Export three columns (user, song, count) as CSV in place of an earlier export.

    Sorted input stays sorted when the part files are read by name. Without a header every field is
    quoted, because readers drop a bare U+FEFF at the start of a file.
    """
    (
        triplets.toDF(*TRIPLET_CSV_HEADER)
        .write.options(
            **CSV_DIALECT,
            header=header,
            quoteAll=not header,
            maxRecordsPerFile=CSV_RECORDS_PER_FILE,
        )
        .csv(target.path, mode="overwrite")
    )


def read_triplet_csv(source: Folder, header: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_triplet_csv`. Empty fields become empty strings."""
    records = (
        source.spark.read.schema(TRIPLET_FIELDS)
        .options(**CSV_DIALECT, header=header, multiLine=True)
        .csv(source.path)
    )
    return records.fillna("")


def write_paragraphs(paragraphs: DataFrame, target: Folder) -> None:
    """Write a single column of newline-terminated strings verbatim, overwriting any previous output."""
    text = F.col(paragraphs.columns[0])
    text_without_newline = F.left(text, F.length(text) - 1)
    paragraphs.select(text_without_newline).write.mode("overwrite").text(target.path)
