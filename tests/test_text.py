"""Test parsing exhaustively on short strings of edge-case characters. All input is synthetic."""

from itertools import product

from pyspark.sql import functions as F

from playlens import schemas
from playlens.functions.messages import (
    encode_request,
    parse_requester,
    parse_sent_epoch,
)
from playlens.functions.text import as_int32
from playlens.operators import ingest
from tests import awkward, brute_force
from tests.support import parse_count, get_physical_plan


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_lines_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), schemas.LINES)


def test_count_parsing_accepts_only_optional_sign_and_ascii_digits(spark):
    texts = [
        *generate_all_strings("+-07 .e\n\x00\x7f٣", 3),
        *awkward.COUNTS,
        "2147483647",
        "-2147483648",
        None,
    ]
    parsed_df = make_lines_df(spark, texts).select(
        "line_text", as_int32(F.col("line_text"))
    )
    assert dict(parsed_df.collect()) == {text: parse_count(text) for text in texts}


def test_csv_lines_are_parsed_strictly(spark):
    texts = [
        *generate_all_strings('a,"', 8),
        *generate_all_strings('a," \\', 5),
        *awkward.MALFORMED_CSV_LINES,
    ]
    for row in ingest.parse_triplet_csv(make_lines_df(spark, texts)).collect():
        if row.line_text in ("", "user,song,count"):
            assert row.reason == ingest.SKIPPED
        elif fields := brute_force.parse_csv_record(row.line_text):
            assert (row.user_id, row.song, row.play_count, row.reason) == (
                *fields,
                None,
            )
        else:
            assert (row.user_id, row.song, row.play_count, row.reason) == (
                None,
                None,
                None,
                ingest.MALFORMED,
            )


def test_length_limits_are_exclusive_and_count_code_points(spark):
    expected_reasons = {
        (12, 59, 3): None,
        (13, 60, 4): "user_too_long",
        (12, 60, 4): "song_too_long",
        (0, 0, 4): "count_too_long",
    }
    lines_df = make_lines_df(
        spark,
        [",".join("🎵" * length for length in lengths) for lengths in expected_reasons],
    )
    validated_df = ingest.check_lengths(
        ingest.parse_triplet_csv(lines_df), ingest.LengthLimits()
    )
    assert {
        (row.user_len, row.song_len, row.count_len): row.reason
        for row in validated_df.collect()
    } == expected_reasons


def test_request_encoding_round_trips(spark):
    requests = list(
        product([0, 7, 1738400000, 9999999999], [0, 52, -52, 2**31 - 1, -(2**31)])
    )
    encoded_col = encode_request(F.col("epoch"), F.col("requester"))
    decoded_df = spark.createDataFrame(requests, "epoch long, requester int").select(
        parse_sent_epoch(encoded_col), parse_requester(encoded_col)
    )
    assert [tuple(row) for row in decoded_df.collect()] == requests


def test_malformed_request_values_parse_to_null_requester(spark):
    assert (
        make_lines_df(spark, awkward.MALFORMED_MESSAGE_VALUES)
        .filter(parse_requester(F.col("line_text")).isNotNull())
        .isEmpty()
    )


def test_line_is_parsed_once_regardless_of_downstream_filters(spark):
    validated_df = ingest.check_lengths(
        ingest.parse_triplet_csv(make_lines_df(spark, ["a,b,1"])), ingest.LengthLimits()
    )
    assert (
        get_physical_plan(ingest.filter_accepted(validated_df)).count(
            "regexp_extract_all"
        )
        == 1
    )
