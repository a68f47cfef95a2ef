"""Parse and validate raw input lines.

Each parser keeps the raw line and adds the parsed fields and a ``reason`` column, which is null for valid lines.
Parsing requires no shuffle, and invalid lines never fail the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.functions.evaluation import prevent_pushdown
from playlens.functions.text import csv_fields, fields_to_columns, unquote
from playlens.operators.ordering import is_among_smallest, number_rows
from playlens.schemas import LISTEN_FIELDS, TRIPLET_CSV_HEADER, TRIPLET_FIELDS

SKIPPED, MALFORMED = "skipped", "malformed"


@dataclass(frozen=True)
class LengthLimits:
    """Exclusive upper bounds on field lengths, in characters. The loader rejects records that reach a limit."""

    user: int = 13
    song: int = 60
    count: int = 4


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records."""
    return parsed.filter("reason IS NULL")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine. Skipped lines are not records and are excluded."""
    return parsed.filter(F.col("reason") != SKIPPED)


def drop_accepted_raw_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for valid records, since it duplicates their parsed fields."""
    return parsed.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def parse_tab_separated(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split lines on every tab into the fields of ``schema``. Quotes are treated as literal characters."""
    split = lines.withColumn("fields", prevent_pushdown(F.split("line_text", "\t")))
    n_fields = F.size("fields")
    reason = F.when(n_fields < len(schema), "too_few_fields").when(
        n_fields > len(schema), "too_many_fields"
    )
    fields = fields_to_columns(F.col("fields"), schema)
    return split.select(
        *lines.columns, *fields, n_fields.alias("n_fields"), reason.alias("reason")
    )


def parse_listen_log(lines: DataFrame) -> DataFrame:
    """Parse a listening log. User, artist and track are required; the timestamp and other IDs are not validated."""
    missing_field_reason = (
        F.when(F.col("user_id") == "", "no_user")
        .when(F.col("artist_name") == "", "no_artist")
        .when(F.col("track_name") == "", "no_track")
    )
    return parse_tab_separated(lines, LISTEN_FIELDS).withColumn(
        "reason", F.coalesce("reason", missing_field_reason)
    )


def parse_profile(lines: DataFrame) -> DataFrame:
    """Parse a provider's tab-separated play counts."""
    return parse_tab_separated(lines, TRIPLET_FIELDS)


def profile_head(lines: DataFrame, n_lines: int) -> DataFrame:
    """Return the valid records in a profile's first ``n_lines`` lines, in file order and numbered by ``row_no``."""
    fields = TRIPLET_FIELDS.fieldNames()
    records = filter_accepted(
        parse_profile(lines.filter(is_among_smallest(lines, F.col("line_no"), n_lines)))
    )
    return number_rows(
        records.select("line_no", *fields), ["line_no"], "row_no"
    ).select("row_no", *fields)


def parse_triplet_csv(lines: DataFrame) -> DataFrame:
    """Parse CSV exports with one record per line. Empty lines and headers are skipped anywhere in the input."""
    split = lines.withColumn("fields", prevent_pushdown(csv_fields(F.col("line_text"))))
    values = (
        unquote(F.get("fields", i)).alias(name)
        for i, name in enumerate(TRIPLET_FIELDS.fieldNames())
    )
    record = F.when(F.size("fields") >= len(TRIPLET_FIELDS), F.struct(*values))
    is_empty_or_header = F.col("line_text").isin("", ",".join(TRIPLET_CSV_HEADER))
    reason = F.when(is_empty_or_header, SKIPPED).when(
        F.col("record").isNull(), MALFORMED
    )
    return split.withColumn("record", prevent_pushdown(record)).select(
        *lines.columns, "record.*", reason.alias("reason")
    )


def normalise_csv_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's CSV reader to the output schema of :func:`parse_triplet_csv`."""
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return records.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.to_csv(F.struct("*"), csv_options).alias("line_text"),
        "*",
        F.lit(None).cast("string").alias("reason"),
    )


def check_lengths(parsed: DataFrame, limits: LengthLimits) -> DataFrame:
    """Add the three field lengths and set ``reason``, if still null, where a field reaches its limit."""
    with_lengths = parsed.withColumns(
        {
            "user_len": F.length("user_id"),
            "song_len": F.length("song"),
            "count_len": F.length("play_count"),
        }
    )
    too_long_reason = (
        F.when(F.col("user_len") >= limits.user, "user_too_long")
        .when(F.col("song_len") >= limits.song, "song_too_long")
        .when(F.col("count_len") >= limits.count, "count_too_long")
    )
    return with_lengths.withColumn("reason", F.coalesce("reason", too_long_reason))


def load_counters() -> list[Column]:
    """Return aggregates that count validated lines in total and by outcome. Each line has exactly one outcome."""
    reason = F.col("reason")
    return [
        F.count("*").alias("n_lines"),
        F.count_if(reason == SKIPPED).alias("n_skipped"),
        F.count_if(reason == MALFORMED).alias("n_malformed"),
        F.count_if(reason.endswith("_too_long")).alias("n_too_long"),
        F.count_if(reason.isNull()).alias("n_loaded"),
    ]
