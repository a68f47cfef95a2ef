from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playlens.session import build_session
from playlens.sources.folders import Folder
from tests import awkward
from tests.support import settings, write_tables


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample input {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the dataset directory selected by indirect parametrization: tiny, small, awkward or empty."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def at_scale(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-scale code paths on small test data: no broadcasts, salted keys and many index cells."""
    limits = {
        "operators.skew.ROWS_PER_SALT": 10,
        "operators.skew.SAMPLE_SHARE": 0.5,
        "operators.skew.NEGLIGIBLE_BYTES": 0,
        "operators.skew.BROADCAST_BYTES": 0,
        "operators.ordering.ROWS_PER_WINDOW": 0,
        "operators.fm.weights.BROADCAST_FEATURES": 0,
        "operators.neighbours.cells.SONGS_PER_CELL": 8,
        "operators.neighbours.index.SMALL_CATALOGUE": 8,
        "operators.neighbours.index.MEDIUM_CATALOGUE": 8,
        "operators.neighbours.index.FEW_QUERIES": 5,
        "operators.neighbours.visits.QUERIES_PER_LANE": 16,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"playlens.{name}", value)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        yield


@pytest.fixture
def log(caplog: pytest.LogCaptureFixture) -> pytest.LogCaptureFixture:
    caplog.set_level(logging.INFO, "playlens")
    return caplog


@pytest.fixture
def store_dir(tmp_path: Path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))
