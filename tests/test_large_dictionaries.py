"""Tests for encoding ratings with ID dictionaries that are too large to broadcast. All ratings are synthetic."""

from playlens.operators.ids import RatingIds
from tests.support import get_physical_plan, collect_sorted_rows, settings
from tests.test_hash_joins import NO_ADAPTIVE_HASH_JOINS
from tests.test_rating_blocks import make_skewed_ratings


def test_encodes_ratings_without_sort_merge_join(spark, at_scale):
    ratings_df = make_skewed_ratings(spark)
    rows = collect_sorted_rows(ratings_df)
    users, songs = (sorted({row[column_ix] for row in rows}) for column_ix in (1, 2))
    with settings(spark, NO_ADAPTIVE_HASH_JOINS):
        encoded_df = RatingIds.of(ratings_df).encode(ratings_df)
        assert collect_sorted_rows(encoded_df) == [
            (*row, users.index(row[1]), songs.index(row[2])) for row in rows
        ]
        assert "SortMergeJoin" not in get_physical_plan(encoded_df)
