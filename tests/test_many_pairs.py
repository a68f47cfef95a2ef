"""Tests for deduplicating more user-song pairs to score than a scan task can hold in memory."""

from playlens import schemas
from playlens.operators import listens
from playlens.plans.inputs import read_ratings
from playlens.sources.store import Store
from tests.support import (
    get_physical_plan,
    sort_rows,
    read_play_counts,
    collect_sorted_rows,
    read_valid_ratings,
)


def test_pairs_are_deduplicated_in_bounded_partitions(
    spark, awkward_dir, at_scale, monkeypatch
):
    rated_pairs = {rating[:2] for rating in read_valid_ratings(awkward_dir).values()}
    play_counts = read_play_counts(awkward_dir)
    monkeypatch.setattr(
        "playlens.operators.skew.ROWS_PER_HASH_TABLE", len(rated_pairs) // 10
    )
    store = Store(spark, awkward_dir)
    pairs_df = listens.rated_or_played_pairs(
        read_ratings(store), store.source(schemas.LISTENS)
    )
    assert collect_sorted_rows(pairs_df) == sort_rows(
        (*pair, pair in rated_pairs) for pair in rated_pairs | play_counts.keys()
    )
    assert pairs_df.rdd.getNumPartitions() >= 10
    assert "HashAggregate" not in get_physical_plan(pairs_df).split("Exchange", 1)[1]
