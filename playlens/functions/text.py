"""Parse numbers, keys and fields from potentially malformed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SONG_KEY_SEPARATOR = "|||"

# Spark's CSV reader silently repairs broken quoting, so exports are parsed with a strict regex. Each field must
# directly follow the previous one and either be fully quoted, with inner quotes doubled, or not start with a quote.
_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is an optional sign followed by ASCII digits, with no surrounding whitespace."""
    return text.rlike(r"\A[+-]?[0-9]+\z")


def as_int32(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer; return null if it is invalid.

    A plain cast would accept padding. Most counts are a single character and cannot be padded, so they skip the regex.
    """
    return F.when((F.octet_length(text) == 1) | is_integer(text), text.try_cast("int"))


def song_key(artist: Column, track: Column) -> Column:
    """Build the canonical song key; return null if the artist or track is null."""
    return F.concat(artist, F.lit(SONG_KEY_SEPARATOR), track)


def strip_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROLS))


def fields_to_columns(fields: Column, schema: StructType) -> list[Column]:
    """Cast the ``fields`` array to the columns of ``schema`` by position. Missing elements become null."""
    return [
        F.get(fields, i).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and stopping at the first malformed field."""
    matches = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), matches).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed CSV field and unescape its inner quotes."""
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
