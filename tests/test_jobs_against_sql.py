"""Tests that each job matches its reference SQL, if it has any, on typical, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from playlens.cli import discover_jobs
from tests.support import assert_matches_sql, executed_plans, simulate_executor_loss


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = [
    name for name, job in discover_jobs().items() if get_reference_sql(job)
]
JOBS_WITHOUT_SQL = [name for name in discover_jobs() if name not in JOBS_WITH_SQL]

EMPTY_INPUT_ROW_COUNTS = {
    "split_play_totals": 10,
    "triplet_domain_counts_approx": 1,
    "fm_training_curve": 51,
}


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, data_dir):
    job = discover_jobs()[name]
    with executed_plans(spark) as plans:
        assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)
    assert plans and not any(
        "Cartesian" in plan or "NestedLoop" in plan for plan in plans
    )


@pytest.mark.parametrize("name", ["train_song_model", "related_songs_for_requests"])
def test_job_recovers_from_executor_loss_after_every_checkpoint(
    spark, awkward_dir, at_scale, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    job = discover_jobs()[name]

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    assert_matches_sql(job(spark, awkward_dir), get_reference_sql(job), awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    assert len(
        discover_jobs()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
