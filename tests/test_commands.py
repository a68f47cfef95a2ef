"""Tests for the CLI and the application entry point."""

import pytest

from playlens import app, cli, schemas, watch
from playlens.operators.als import AlsSettings
from playlens.plans import popularity_sql
from playlens.sources.topics import RESULT_TOPIC, FolderTopic
from playlens.streaming.producers import RequestProducer
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_cli_defaults_match_job_defaults(name):
    args = cli.build_parser().parse_args([name, "--data", "tables"])
    assert cli.get_job_options(args) == (args.job.__kwdefaults__ or {})


def test_cli_overrides_individual_settings_fields():
    argv = [
        "als_holdout_predictions",
        "--data",
        "tables",
        "--settings.rank",
        "8",
        "--share",
        "0.2",
    ]
    options = cli.get_job_options(cli.build_parser().parse_args(argv))
    assert (options["settings"], options["share"]) == (AlsSettings(rank=8), 0.2)


def test_cli_prints_result_or_writes_parquet(spark, tiny_dir, tmp_path, capsys):
    cli.main(["popular_songs_chart", "--data", tiny_dir, "--size", "2"])
    assert capsys.readouterr().out.count("|||") == 2
    cli.main(
        ["popular_songs", "--data", tiny_dir, "--output", str(tmp_path / "ranking")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "ranking")),
        popularity_sql.POPULAR_SONGS,
        tiny_dir,
    )


def test_watch_logs_topic_messages(spark, folder, log):
    RequestProducer(FolderTopic(folder, "songs")).send(
        spark.sql("SELECT 'a song' AS song"), "song"
    )
    watch.main(["--stream", folder.path, "--topic", "songs", "--from-start", "--first"])
    assert "1 messages" in log.text and "'a song'" in log.text


def test_app_trains_only_when_train_flag_is_set(spark, tmp_path, folder, store_dir):
    data_dir = write_tables(
        tmp_path / "data",
        song_vectors=[("a", [0.0] * 5), ("old", [1.0] * 5)],
        triplets=[
            (1, "fan", "a", "3"),
            (2, "fan", "far", "90"),
            (3, "fan", "near", "4"),
        ],
        startup_songs=[(1, "a"), (2, "unknown")],
    )
    argv = [
        "--data",
        data_dir,
        "--store",
        store_dir,
        "--stream",
        str(tmp_path / "topics"),
        "--pause",
        "0",
    ]
    app.main(argv)
    assert read_stored_rows(spark, store_dir, schemas.SONG_VECTORS) == []
    assert read_stored_rows(spark, store_dir, schemas.REQUEST_HISTORY) == [
        ("a", ["a", "old"])
    ]
    app.main([*argv, "--train", "TRUE", "--results", folder.path])
    assert collect_sorted_rows(
        FolderTopic(folder, RESULT_TOPIC).read().select("msg_key", "msg_value")
    ) == [("a", "a, near, far")]
    assert read_stored_rows(spark, store_dir, schemas.REQUEST_HISTORY) == [
        ("a", ["a", "near", "far"])
    ]
    assert not spark.streams.active
