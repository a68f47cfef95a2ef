"""Readers for the input tables and regular expressions for word tokenisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.session import estimate_size_bytes

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_MIN_SPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, text, lang, source, n_chars``, repartitioning if the input is too small to split across cores."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(n_cores)
        if estimate_size_bytes(documents) < n_cores * _MIN_SPLIT_BYTES
        else documents
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id, url, html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name), F.lit(""))
