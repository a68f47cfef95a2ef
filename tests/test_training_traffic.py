"""Test that training shuffle size does not grow with file count, retained user factors or hot users. All ratings are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from playlens.operators import als, skew
from playlens.operators.rating_blocks import RatingBlocks, RegressionConfig
from playlens.operators.rating_matrix import IndexedRatings
from tests.support import settings, get_shuffle_write_bytes
from tests.test_rating_lanes import N_RATINGS, make_long_tail_ratings


def test_song_indexing_shuffle_bytes_do_not_grow_with_file_count(spark, tmp_path):
    expected_counts = Counter(
        row.song for row in make_long_tail_ratings(spark).collect()
    )

    def measure_shuffle_bytes(n_files):
        path = str(tmp_path / str(n_files))
        make_long_tail_ratings(spark).write.option(
            "maxRecordsPerFile", N_RATINGS // n_files
        ).parquet(path)
        bytes_before = get_shuffle_write_bytes(spark)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            indexed_ratings = IndexedRatings.of(spark.read.parquet(path))
        assert (
            dict(indexed_ratings.songs.select("song", "n_rows").collect())
            == expected_counts
        )
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(40) < 1.1 * measure_shuffle_bytes(4)


def test_retaining_user_factors_does_not_increase_shuffle_bytes(spark, monkeypatch):
    monkeypatch.setattr("playlens.operators.rating_matrix.FEW_RATINGS", 100)

    def measure_shuffle_bytes(train_fn):
        bytes_before = get_shuffle_write_bytes(spark)
        train_fn(
            make_long_tail_ratings(spark), als.varied_start, als.AlsSettings(rounds=1)
        )
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(als.train) <= measure_shuffle_bytes(als.train_songs)


def test_hot_user_does_not_increase_shuffle_bytes_per_iteration(
    spark, at_scale, monkeypatch
):
    skewed_user_col = F.when(F.col("triplet_id") % 4 == 0, "radio").otherwise(
        F.col("user_id")
    )
    indexed_ratings = IndexedRatings.of(
        make_long_tail_ratings(spark).withColumn("user_id", skewed_user_col)
    )

    def measure_shuffle_bytes(hot_key_threshold):
        monkeypatch.setattr(skew, "ROWS_PER_SALT", hot_key_threshold)
        with RatingBlocks(indexed_ratings, RegressionConfig(5, 1.0)) as blocks:
            song_factors = blocks.start(
                als.random_initializer(1)(indexed_ratings.songs, 5)
            )
            bytes_before = get_shuffle_write_bytes(spark)
            blocks.run_round(song_factors)
            return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(hot_key_threshold=10) < 1.1 * measure_shuffle_bytes(
        hot_key_threshold=N_RATINGS
    )
