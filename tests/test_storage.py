"""Tests for Parquet tables, append-only logs, raw files and the shared working directory."""

import csv
import io
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlens import schemas, session
from playlens.sources import files, tables
from playlens.sources.folders import Folder
from playlens.sources.store import Store
from playlens.sources.tables import ParquetLog, ParquetTable
from tests import awkward
from tests.support import sort_rows, read_part_files, collect_sorted_rows, settings

TOTALS_SPEC = schemas.POPULAR_SONGS


def make_totals_df(spark, **plays):
    return files.create_small_df(spark, list(plays.items()), TOTALS_SPEC.schema)


@pytest.mark.parametrize("rewrite_share", [0, 1000])
def test_upserts_update_insert_and_delete_across_snapshots_and_compactions(
    spark, folder, monkeypatch, rewrite_share
):
    monkeypatch.setattr(tables, "UPSERTS_PER_FOLD", 2)
    monkeypatch.setattr(tables, "REWRITE_SHARE", rewrite_share)
    table, expected = ParquetTable(folder, TOTALS_SPEC), {}
    for changes in (
        {"a": 1, "b": 2},
        {"a": -1, "c": 3},
        {},
        {"a": 4, "x": -1},
        {"b": 5},
        {"c": -1},
        {"a": 6},
    ):
        table.upsert(make_totals_df(spark, **changes), delete_when=F.col("plays") < 0)
        expected = {
            song: plays for song, plays in (expected | changes).items() if plays >= 0
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert table.superseded()
    assert not any(
        path in file
        for path in table.superseded()
        for file in table.read().inputFiles()
    )


def test_small_upserts_do_not_rewrite_large_snapshot_and_empty_upserts_are_noops(
    spark, folder
):
    table = ParquetTable(folder, TOTALS_SPEC)
    table.replace(spark.range(200_000).selectExpr("string(id) AS song", "0L AS plays"))
    for n in range(100):
        table.upsert(make_totals_df(spark, **{str(n % 70): n}))
    paths_before = set(Path(table.folder.path).iterdir())
    table.upsert(make_totals_df(spark))
    table.upsert(table.read().filter("plays < 0"))
    assert set(Path(table.folder.path).iterdir()) == paths_before
    assert table.folder.children("*-snapshot") == ["0000000001-snapshot"]
    assert (
        len({Path(file).parent for file in table.read().inputFiles()})
        <= tables.UPSERTS_PER_FOLD + 1
    )
    assert tuple(table.read().agg(F.count("*"), F.sum("plays")).first()) == (
        200_000,
        sum(range(30, 100)),
    )


def test_rewritten_snapshot_files_have_disjoint_key_ranges(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_FOLD", 1)
    monkeypatch.setattr(tables, "REWRITE_SHARE", 0)
    table = ParquetTable(folder, TOTALS_SPEC)
    table.replace(
        spark.range(1000).selectExpr("md5(string(id)) AS song", "id AS plays")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.upsert(make_totals_df(spark, a=1))
        table.upsert(make_totals_df(spark, b=2))
    snapshot_dir = Path(table.folder.path, max(table.folder.children("*-snapshot")))
    parts = [
        pq.read_table(path)["song"].to_pylist()
        for path in sorted(snapshot_dir.glob("part-*"))
    ]
    keys = [song for part in parts for song in part]
    assert len(parts) > 1 and len(keys) == 1001 and keys == sorted(keys)


def test_reads_are_snapshot_isolated_and_writes_are_atomic(spark, folder):
    table = ParquetTable(
        folder, TOTALS_SPEC, initial=lambda: make_totals_df(spark, a=1)
    )
    table.upsert(make_totals_df(spark, b=2), label="May/June")
    before_df = table.read()
    table.replace(before_df.withColumn("plays", F.col("plays") * 10))
    with pytest.raises(Exception, match="on purpose"):
        table.upsert(
            before_df.withColumn("plays", F.raise_error("on purpose").cast("long")),
            label="July",
        )
    assert collect_sorted_rows(before_df) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read()) == [("a", 10), ("b", 20)]
    assert table.has_applied("May/June") and not any(
        map(table.has_applied, ["July", "May", "*"])
    )
    assert [Path(path).name for path in table.superseded()] == ["0000000001-snapshot"]


def test_log_append_is_idempotent_per_batch(spark, folder):
    log = ParquetLog(folder, TOTALS_SPEC)
    assert collect_sorted_rows(log.read()) == []
    for label, plays in ("first", 1), ("second", 2), ("first", 3):
        log.append(make_totals_df(spark, a=plays), label)
    assert collect_sorted_rows(log.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(log.read("second")) == [("a", 2)]


def test_stored_tables_take_precedence_over_input_tables(spark, awkward_dir, store_dir):
    store = Store(spark, awkward_dir, store_dir)
    input_count = store.read(schemas.TRIPLETS).count()
    store.save(schemas.TRIPLETS, store.read(schemas.TRIPLETS).limit(1))
    assert Store(spark, awkward_dir, store_dir).read(schemas.TRIPLETS).count() == 1
    assert Store(spark, awkward_dir).read(schemas.TRIPLETS).count() == input_count
    with pytest.raises(FileNotFoundError, match="no table called popular_songs"):
        store.read(TOTALS_SPEC)


@pytest.mark.parametrize("suffix", ["orc", "json"])
def test_reads_orc_and_json_input(spark, awkward_dir, tmp_path, suffix):
    input_df = Store(spark, awkward_dir).source(schemas.TRIPLETS)
    input_df.write.save(str(tmp_path / f"triplets.{suffix}"), suffix)
    assert collect_sorted_rows(
        Store(spark, str(tmp_path)).source(schemas.TRIPLETS)
    ) == collect_sorted_rows(input_df)


def test_text_input_preserves_line_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" * (number % 4) for number in range(900)]
    (tmp_path / "profile_lines.tsv").mkdir()
    for name, part in ("a", lines[:50]), ("b", lines[50:890]), ("c", lines[890:]):
        (tmp_path / "profile_lines.tsv" / name).write_text(
            "".join(f"{line}\n" for line in part)
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        numbered_lines = collect_sorted_rows(
            Store(spark, str(tmp_path)).source(schemas.PROFILE_LINES)
        )
    assert [line for _, line in numbered_lines] == lines
    assert len(dict(numbered_lines)) == len(lines)


@pytest.mark.parametrize("header", [True, False])
def test_csv_export_round_trips_arbitrary_text(spark, folder, header):
    names = [*awkward.NAMES, *awkward.MULTILINE_NAMES, ""]
    records = [*((name, name, name) for name in names), schemas.TRIPLET_CSV_HEADER]
    export_df = spark.createDataFrame(records, schemas.TRIPLET_FIELDS).repartition(
        len(records)
    )
    files.write_triplet_csv(export_df, folder / "export", header)
    assert collect_sorted_rows(
        files.read_triplet_csv(folder / "export", header)
    ) == sort_rows(records)
    parts = [
        list(csv.reader(io.StringIO(text, newline="")))
        for text in read_part_files((folder / "export").path)
    ]
    assert sort_rows(record for part in parts for record in part[header:]) == sort_rows(
        records
    )


def test_temporary_scratch_removes_only_tables_created_in_its_scope(spark):
    outer_df = session.materialize_as_parquet(spark.range(1))
    with session.temporary_scratch(spark):
        scratch_files = session.materialize_as_parquet(outer_df).inputFiles()
    assert scratch_files and not any(
        Folder(spark, file).exists() for file in scratch_files
    )
    assert session.materialize_as_parquet(outer_df).count() == 1


def make_fake_session(master, shared_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={session.SHARED_DIR_SETTING: shared_dir}
        ),
        checkpoint_dirs,
    )


def test_cluster_uses_configured_shared_dir():
    cluster_session, checkpoint_dirs = make_fake_session("yarn", "hdfs:///shared/work")
    assert session.new_scratch_path(cluster_session).startswith(
        "hdfs:///shared/work/playlens-"
    )
    assert checkpoint_dirs == ["hdfs:///shared/work"]


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_root(make_fake_session("yarn")[0])


@pytest.mark.parametrize("size", [0, 5])
def test_materialized_rows_are_counted_and_checkpointed_in_shared_dir(spark, size):
    def list_checkpoints():
        return set(
            Path(session.get_shared_root(spark).removeprefix("file:")).rglob("rdd-*")
        )

    checkpoints_before = list_checkpoints()
    materialized_df, count = session.materialize_and_count(
        spark.range(9).filter(f"id < {size}").distinct()
    )
    assert count == materialized_df.count() == size
    assert list_checkpoints() - checkpoints_before
