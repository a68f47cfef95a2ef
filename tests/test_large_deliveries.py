"""Tests for merging an incoming batch that is too large to broadcast."""

from playlens.plans import loading, loading_sql
from tests.support import assert_matches_sql, executed_plans


def test_large_batch_is_merged_and_read_back_without_sort_merge_join(
    spark, awkward_dir, at_scale
):
    with executed_plans(spark) as plans:
        merged_df = loading.merge_listens_into_triplets(spark, awkward_dir)
        assert_matches_sql(
            merged_df, loading_sql.MERGE_LISTENS_INTO_TRIPLETS, awkward_dir
        )
    assert not any("SortMergeJoin" in plan for plan in plans)
