"""Tests that merging a large batch avoids shuffling unaffected totals. All plays are synthetic."""

import pytest
from pyspark.sql import functions as F

from playlens import schemas
from playlens.operators import listens, rating_matrix, sieve
from playlens.session import materialize_as_parquet
from playlens.sources.tables import ParquetTable
from tests.support import get_shuffle_write_bytes

N_PAIRS, N_HEARD, NAME_BYTES = 40_000, 500, 32


def make_pairs(spark, *bounds):
    columns = (
        "concat('fan', id) AS user_id",
        "md5(string(id)) AS artist_name",
        "'Track' AS track_name",
    )
    return spark.range(*bounds).selectExpr(*columns)


def test_upsert_and_read_shuffle_few_unaffected_totals(spark, folder, at_scale):
    table = ParquetTable(folder, schemas.PLAY_TOTALS)
    table.replace(
        listens.build_initial_totals(listens.count_plays(make_pairs(spark, N_PAIRS)))
    )
    batch_df = make_pairs(spark, N_PAIRS - N_HEARD, N_PAIRS + N_HEARD)
    bytes_before = get_shuffle_write_bytes(spark)
    table.upsert(listens.compute_updated_totals(table.read(), batch_df, "monday"))
    merged_df = materialize_as_parquet(table.read())
    assert get_shuffle_write_bytes(spark) - bytes_before < N_PAIRS * NAME_BYTES / 2
    assert dict(merged_df.groupBy("plays").count().collect()) == {
        1: N_PAIRS,
        2: N_HEARD,
    }


@pytest.mark.parametrize("max_words", [1, 8, 1000])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(2000).selectExpr("nullif(id DIV 2, 999) AS id")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in sieve.prefilter_by_keys(df, spark.range(200), 200, ["id"])
    )
    assert sorted(candidate_ids + unmatched_ids, key=str) == sorted(
        [*range(999), None] * 2, key=str
    )
    assert set(unmatched_ids).isdisjoint(range(200))


def test_song_key_falls_back_to_name_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(rating_matrix, "song_hash", lambda: F.length("song"))
    songs_df = listens.played_pairs(make_pairs(spark, 5))
    assert (
        songs_df.select(rating_matrix.choose_compact_song_key(songs_df))
        .distinct()
        .count()
        == 5
    )
