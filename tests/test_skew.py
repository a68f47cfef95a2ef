"""Tests that salted joins match unsalted joins while splitting hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from playlens.operators import skew
from tests.support import get_physical_plan, collect_sorted_rows, settings


@pytest.fixture
def plays(spark):
    song_expr = "CASE WHEN id % 5 < 3 THEN 'hit' WHEN id % 5 = 3 THEN string(id % 97) END AS song"
    return spark.range(5000).selectExpr("id", song_expr)


@pytest.fixture
def songs(spark):
    return spark.range(60).selectExpr(
        "if(id = 0, 'hit', string(id)) AS song", "id AS number"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_splits_hot_key(
    at_scale, plays, songs, how
):
    joined_df = skew.join_lookup_tables(plays, "id", {"song": songs}, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        plays.join(songs, "song", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_keys_beyond_hot_key_limit_are_still_joined(
    at_scale, monkeypatch, plays, songs
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert len(skew.Salting.from_sample(plays, "song").hot) == 1
    assert collect_sorted_rows(
        skew.join_lookup_tables(plays, "id", {"song": songs})
    ) == collect_sorted_rows(plays.join(songs, "song"))


def test_table_is_broadcast_only_within_size_limit(spark, plays, songs):
    def get_join_plan(n_rows):
        return get_physical_plan(
            plays.join(skew.broadcast_if_small(songs, n_rows, 40), "song")
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin" in get_join_plan(60)
        assert "BroadcastHashJoin" not in get_join_plan(10**7)
