"""Wire formats for requests and responses.

A request's key is a song. Its value is ten digits of epoch seconds immediately followed by the
requester's signed 32-bit id, e.g. ``1738400000-52``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DIGITS = 10

# Response formatting for human-readable reports and the result topic.
LIST_SEPARATOR = ", "
REPORT_FORMAT = "Track Name: %s\nRecommendation List: %s\n\n"


def encode_request(sent_epoch: Column, requester_id: Column) -> Column:
    """Encode the value of a request message."""
    return F.concat(
        F.lpad(sent_epoch.cast("string"), EPOCH_DIGITS, "0"),
        requester_id.cast("string"),
    )


def parse_requester(value: Column) -> Column:
    """Parse the requester id from a request value; return null if any part of the value is malformed."""
    is_well_formed = value.rlike(rf"\A[0-9]{{{EPOCH_DIGITS}}}[+-]?[0-9]+\z")
    # Failed casts are slow, so parse as bigint and check the int32 range explicitly.
    requester_id = F.substr(value, F.lit(EPOCH_DIGITS + 1)).try_cast("bigint")
    return F.when(
        is_well_formed & requester_id.between(-(2**31), 2**31 - 1),
        requester_id.try_cast("int"),
    )


def parse_sent_epoch(value: Column) -> Column:
    """Parse the send time, in epoch seconds, from a well-formed request value."""
    return F.substring(value, 1, EPOCH_DIGITS).try_cast("bigint")


def format_song_list(songs: Column) -> Column:
    """Join an array of songs into a comma-separated string."""
    return F.array_join(songs, LIST_SEPARATOR)


def format_report(song: Column, songs: Column) -> Column:
    """Format one response as human-readable text; return an empty string if ``songs`` is null."""
    return F.when(
        songs.isNotNull(), F.format_string(REPORT_FORMAT, song, format_song_list(songs))
    ).otherwise("")
