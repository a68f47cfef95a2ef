"""Test helpers for building input data directories and comparing results."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playlens import schemas
from playlens.sources.folders import Folder
from playlens.sources.tables import ParquetTable

INPUT_TABLES = (
    schemas.TRIPLETS,
    schemas.LISTENS,
    schemas.LISTEN_LINES,
    schemas.PROFILE_LINES,
    schemas.TRIPLET_LINES,
    schemas.SONG_VECTORS,
    schemas.USER_VECTORS,
    schemas.SONG_REQUESTS,
    schemas.REQUEST_HISTORY,
    schemas.STARTUP_SONGS,
    schemas.FM_SAMPLES,
    schemas.FM_WEIGHTS,
)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given rows as Parquet tables in ``data_dir``; all other input tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        records = [
            dict(zip(spec.schema.fieldNames(), row, strict=True))
            for row in tables.pop(spec.name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    assert not tables
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_count(text: str | None) -> int | None:
    if text is None or not re.fullmatch("[+-]?[0-9]+", text):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def read_valid_ratings(data_dir: str) -> dict[int, tuple[str, str, int]]:
    """Return valid (user, song, play count) tuples keyed by triplet id."""
    rows = read_input_rows(data_dir, "triplets")
    ratings = {
        row["triplet_id"]: (row["user_id"], row["song"], parse_count(row["play_count"]))
        for row in rows
    }
    return {
        triplet_id: rating
        for triplet_id, rating in ratings.items()
        if None not in rating
    }


def read_play_counts(data_dir: str) -> Counter[tuple[str, str]]:
    """Count plays per (user, song) in the listening log."""
    listens = (
        (row["user_id"], row["artist_name"], row["track_name"])
        for row in read_input_rows(data_dir, "listens")
    )
    return Counter(
        (user, f"{artist}|||{track}")
        for user, artist, track in listens
        if user and artist and track
    )


def read_valid_vectors(data_dir: str, table_name: str) -> dict[str, np.ndarray]:
    truncated = (
        (key, np.array(vector[:5]))
        for key, vector in (
            row.values() for row in read_input_rows(data_dir, table_name)
        )
    )
    return {
        key: vector
        for key, vector in truncated
        if len(vector) == 5 and np.isfinite(vector).all()
    }


def read_stored_rows(
    spark: SparkSession, store_dir: str, spec: schemas.TableSpec
) -> list[tuple]:
    """Return the sorted rows that jobs have written to a table in the store."""
    return collect_sorted_rows(ParquetTable(Folder(spark, store_dir), spec).read())


def read_part_files(output_dir: str | Path) -> list[str]:
    """Return the text of each Spark part file in ``output_dir``, ordered by file name."""
    return [
        path.read_bytes().decode() for path in sorted(Path(output_dir).glob("part-*"))
    ]


def is_within_sampling_error(count: int, fraction: float, total: int) -> bool:
    """Return whether ``count`` is within five standard deviations of the binomial mean ``fraction * total``."""
    return abs(count - fraction * total) <= 5 * math.sqrt(
        total * fraction * (1 - fraction)
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block, including writes. The list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_newest_first() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in takewhile(
        lambda execution: execution.executionId() > baseline_id,
        iter_executions_newest_first(),
    ):
        plans.insert(0, execution.physicalPlanDescription())


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files currently on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by all tasks in the session."""
    spark_context = spark._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing every executor by unregistering all shuffle output and removing all cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
