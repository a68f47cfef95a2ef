"""Tests that a training task's peak memory stays bounded as its shards grow. All samples are synthetic."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from playlens.operators.fm import descent, weights


def compute_shard_reports(n_shards, entries_per_shard, n_factors, shard_fn):
    indices = np.arange(n_shards * entries_per_shard)
    ones = np.ones(len(indices))
    columns = {
        "sample_id": indices // 10,
        "feature_ix": indices % 50,
        "sign": ones,
        "trains": indices >= 0,
        "x": ones,
    }
    entries = pa.record_batch(columns)
    shards = pa.ListArray.from_arrays(
        np.arange(n_shards + 1) * entries_per_shard, entries.to_struct_array()
    )
    return weights._compute_reports(
        [pa.record_batch({"entries": shards})],
        shard_fn,
        np.arange(50),
        np.full((50, n_factors), 0.1),
    )


def test_large_shards_are_processed_in_smaller_batches():
    batch_sizes = list(
        compute_shard_reports(200, 5000, 1, lambda shards, _: len(shards.flatten()))
    )
    assert sum(batch_sizes) == 1_000_000 and max(batch_sizes) <= 600_000


@pytest.mark.parametrize(
    "run",
    [
        descent.loss_slopes,
        partial(descent.train_shards, settings=descent.SgdSettings(1), round_no=1),
    ],
)
def test_does_not_materialize_factors_for_all_entries_at_once(run):
    lazy_reports = compute_shard_reports(200, 2000, 32, run)
    tracemalloc.start()
    try:
        assert [report.num_rows for report in lazy_reports] == [50]
        assert tracemalloc.get_traced_memory()[1] < 400_000 * 32 * 8
    finally:
        tracemalloc.stop()
