from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.llm.samples import EDGE_CASE_ROWS, write_documents
from tests.support import simulate_executor_loss, settings


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("blank"), [])


@pytest.fixture
def like_a_cluster(
    spark: SparkSession, at_scale: None, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force many partitions, shuffle hops and batches on small data, and simulate executor loss after every write."""
    limits = {
        "batches.TEXT_BYTES_AT_ONCE": 1000,
        "blocks.TEXT_BYTES_PER_BLOCK": 5000,
        "exchange.HASHES_PER_OWNER": 2000,
        "exchange.MAX_FAN_OUT": 3,
        "exchange.SPARE_BITS": 1,
        "jaccard.shards.SHINGLES_PER_SHARD": 300,
        "components.EDGES_PER_TASK": 40,
        "packing.PIECES_PER_POOL": 100,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"playlens.llm.{name}", value)
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        yield
