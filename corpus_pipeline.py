"""Pipeline that turns raw documents into packed training sequences using the :mod:`playlens.llm` operators.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last preserves the input schema.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playlens.llm import exact_dedup, jaccard, language, packing, secret_scan
from playlens.llm.corpus import read_documents
from playlens.llm.queries import BYTE_TOKENIZER
from playlens.llm.tokens import resolve_tokenizer_path
from playlens.session import build_session, new_scratch_path, temporary_scratch
from playlens.sources.folders import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the corpus labels and drop documents it cannot classify confidently."""
    return language.filter_by_language_score(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring whitespace differences and keeping the first document of each group."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (75% Jaccard similarity on five-word shingles)."""
    return jaccard.deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except example values that appear in many sources. No documents are dropped."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return packing.pack(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like :func:`pack_sequences`, but return the assembled sequences with their token ids for training."""
    return packing.sequences(
        packing.pack(docs, resolve_tokenizer_path(BYTE_TOKENIZER), keep_ids=True)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    token_ids: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``output_dir/<stage>`` (by default in the shared scratch directory)
    and read back by the next stage. The write is atomic, and the stage's intermediate tables are deleted afterwards.
    If ``token_ids`` is set, the last stage is replaced by :func:`fill_sequences` and named ``sequences``.

    Existing output is never overwritten: it raises ``FileExistsError`` unless ``resume`` is set, in which case
    completed stages are skipped. Resuming assumes that the input documents have not changed.
    """
    docs = read_documents(spark, sf_dir)
    output = Folder(spark, output_dir or new_scratch_path(spark))
    stages = [*STAGES[:-1], ("sequences", fill_sequences)] if token_ids else STAGES
    completed = [name for name, _ in stages if (output / name).exists()]
    if completed and not resume:
        raise FileExistsError(
            f"{output.path} already holds {', '.join(completed)}; resume, or name a new folder"
        )
    for name, stage in stages:
        if name not in completed:
            with temporary_scratch(spark):
                output.publish(name, stage(spark, docs, sf_dir).write.format("parquet"))
        docs = spark.read.parquet((output / name).path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a table of documents."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet; never written to",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of every stage"
    )
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    parser.add_argument(
        "--token-ids",
        action="store_true",
        help="write the sequences' ids instead of their layout",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on with a run on the same data that broke off",
    )
    args = parser.parse_args(argv)
    run(
        build_session(args.master),
        args.data,
        args.output,
        token_ids=args.token_ids,
        resume=args.resume,
    )


if __name__ == "__main__":
    main()
