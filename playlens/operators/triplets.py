"""Parse, validate, search and summarise stored play counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import as_int32, is_integer
from playlens.operators.ordering import number_rows, top_rows
from playlens.session import materialize

# A record is frequent when its play count exceeds this threshold.
FREQUENT_PLAYS = 5

# A HyperLogLog sketch with 2^15 registers estimates a distinct count with a standard error of about 0.6%.
SKETCH_BITS = 15

# Per-task sketches are merged in two stages, so that no single task has to read all of them.
SKETCHES_PER_MERGE = 1000


def plays() -> Column:
    """Parse ``play_count`` as a ``bigint`` so that it is safe to sum; null unless it is a valid 32-bit integer."""
    return as_int32(F.col("play_count")).cast("bigint")


def get_valid_ratings(triplets: DataFrame) -> DataFrame:
    """Return the records that are valid for training, as ``triplet_id, user_id, song, plays``."""
    parsed = triplets.select("triplet_id", "user_id", "song", plays().alias("plays"))
    return parsed.filter(
        "user_id IS NOT NULL AND song IS NOT NULL AND plays IS NOT NULL"
    )


def with_reject_reason(triplets: DataFrame) -> DataFrame:
    """Add ``plays`` and a ``reason`` naming the first failed check for records :func:`get_valid_ratings` rejects."""
    reason = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("song").isNull(), "no_song")
        .when(F.col("play_count").isNull(), "no_count")
        .when(~is_integer(F.col("play_count")), "not_integer")
        .when(F.col("plays").isNull(), "out_of_range")
    )
    return triplets.withColumn("plays", plays()).withColumn("reason", reason)


def require_valid_counts(records: DataFrame) -> None:
    """Raise ``ValueError`` if any count in :func:`with_reject_reason` output is missing or not a 32-bit integer."""
    invalid_row = records.filter("plays IS NULL").first()
    if invalid_row is not None:
        raise ValueError(
            f"triplet {invalid_row.triplet_id} has the bad count {invalid_row.play_count!r}"
        )


def frequent(triplets: DataFrame, threshold: int = FREQUENT_PLAYS) -> DataFrame:
    """Filter to records whose parsed play count exceeds ``threshold``, leaving their columns unchanged."""
    return triplets.filter(plays() > threshold)


def summarize_triplets(triplets: DataFrame) -> DataFrame:
    """Return a single row with the row count, the first record and the number of frequent records."""
    fields = ["user_id", "song", "play_count"]
    summary = triplets.agg(
        F.count("*").alias("n_rows"),
        F.min_by(F.struct(*fields), "triplet_id").alias("first"),
        F.count_if(plays() > FREQUENT_PLAYS).alias("n_over_five"),
    )
    first_record_cols = [F.col("first")[name].alias(f"first_{name}") for name in fields]
    return summary.select("n_rows", *first_record_cols, "n_over_five")


def search(triplets: DataFrame, pattern: str) -> DataFrame:
    """Return the records whose song matches a case-insensitive regex, ranked by descending play count."""
    matches = triplets.filter(F.col("song").rlike(f"(?iu){pattern}"))
    # A range-partitioned sort scans its input twice, so materialize the matches first.
    parsed = materialize(
        matches.select("triplet_id", "user_id", "song", plays().alias("plays"))
    )
    return number_rows(parsed, [F.desc_nulls_last("plays"), "triplet_id"], "place")


def get_top_triplets(triplets: DataFrame, limit: int) -> DataFrame:
    """Return the top records without nulls, in descending lexicographic order of user, song and play count."""
    fields = ["user_id", "song", "play_count"]
    non_null_df = triplets.select(fields).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in fields)
    )
    return top_rows(non_null_df, [F.desc(name) for name in fields], limit).select(
        "place", *fields
    )


def compute_domain_counts(triplets: DataFrame) -> DataFrame:
    """Return a single row with exact counts of records, distinct users and distinct songs."""
    return triplets.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("song").alias("n_songs"),
    )


def estimate_domain_counts(triplets: DataFrame) -> DataFrame:
    """Approximate :func:`compute_domain_counts` with HyperLogLog sketches, in one scan and without shuffling keys."""

    def build_sketch(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), SKETCH_BITS
        ).alias(name)

    grouped = triplets.withColumn(
        "group", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    ).groupBy("group")
    return grouped.agg(
        F.count("*").alias("n_rows"), build_sketch("user_id"), build_sketch("song")
    ).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("user_id")).alias("n_users"),
        F.hll_sketch_estimate(F.hll_union_agg("song")).alias("n_songs"),
    )
