"""Reports that run the corpus operators on a data directory's ``documents``, replacing large outputs with hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language,
    packing,
    pii,
    quality,
    secret_scan,
    spans,
    text_measures,
    token_store,
)
from playlens.llm.corpus import read_documents
from playlens.llm.tokens import resolve_tokenizer_path
from playlens.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum ID in its near-duplicate connected component."""
    return jaccard.near_copy_groups(read_documents(spark, data_dir))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% of documents marked ``held_out``."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_documents(spark, data_dir)
    predictions = language.detect_language(
        documents, language.fit(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's length, checksum and position in a sequence of at most 2,048 tokens."""
    return packing.pack(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and its counts of emails, IP addresses, card numbers and phone numbers."""
    detections = pii.find(read_documents(spark, data_dir)).select("doc_id", "spans")
    return _span_report(detections, "email", "ip", "card", "phone")


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token IDs to ORC, then read them back and return each document's position, length and checksum."""
    path = new_scratch_path(spark)
    token_store.write(
        read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return token_store.with_checksums(token_store.read(spark, path))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID to keep, after normalising whitespace."""
    return exact_dedup.find_duplicate_groups(read_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token IDs and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode(
        read_documents(spark, data_dir), tokenizer_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and verdicts, with counts of secret assignments, access keys and hex strings.

    Each document is treated as a repository, and its source as the owner.
    """
    scanned = secret_scan.scan(read_documents(spark, data_dir))
    return _span_report(
        scanned.withColumn("verdicts", F.array_join("spans.verdict", ",")),
        "assign",
        "access",
        "hex",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures, whether they flag it as short or repetitive, and if it passes all rules."""
    base_measures = (
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    )
    base_failed = quality.TOO_SHORT.fails(
        base_measures
    ) | quality.REPEATED_PASSAGES.fails(base_measures)
    evaluated = quality.apply_quality_rules(
        read_documents(spark, data_dir), report=base_measures
    )
    return evaluated.select(
        "doc_id",
        *(measure.__name__ for measure in base_measures),
        base_failed.alias("base_failed"),
        "kept",
    )


def _span_report(detections: DataFrame, *base_kinds: str) -> DataFrame:
    all_spans = F.col("spans")
    return detections.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(all_spans, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            spans.format_spans(spans.filter_by_kind(all_spans, *base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
        *detections.drop("doc_id", "spans").columns,
    )
