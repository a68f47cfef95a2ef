"""Tests that prediction jobs hash join ratings against bounded partitions of the factor tables."""

from playlens.plans import training, training_sql
from tests.support import assert_matches_sql, get_physical_plan, settings

NO_ADAPTIVE_HASH_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": 0}


def test_prediction_with_large_factor_tables_avoids_sort_merge_join(
    spark, awkward_dir, at_scale
):
    with settings(spark, NO_ADAPTIVE_HASH_JOINS):
        for job in training.stored_model_error, training.predict_play_counts:
            result_df = job(spark, awkward_dir)
            assert "SortMergeJoin" not in get_physical_plan(result_df)
            assert_matches_sql(
                result_df, getattr(training_sql, job.__name__.upper()), awkward_dir
            )
