"""Tests for MongoDB and Kafka connector options and row conversion. I/O is mocked, so no server is required."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from playlens import schemas
from playlens.operators import gate
from playlens.sources.store import Store
from tests.support import collect_sorted_rows

# Placeholder connection URIs.
DATABASE = "mongodb://db.invalid/music?readPreference=primary"
BROKER = "kafka://broker.invalid:9092"
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset long, timestamp timestamp"
)


@pytest.fixture
def store(spark, empty_dir):
    return Store(spark, empty_dir, DATABASE)


@pytest.fixture
def saved(monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df, options)),
    )
    return calls


@pytest.fixture
def load_from(spark, monkeypatch):
    def patch_readers(rows, default_schema=None):
        def fake_load(reader, schema=default_schema, **options):
            read_options.update(options, schema=schema)
            return spark.createDataFrame(rows, schema)

        read_options = {}
        monkeypatch.setattr(DataFrameReader, "load", fake_load)
        monkeypatch.setattr(DataStreamReader, "load", fake_load)
        return read_options

    return patch_readers


def test_request_history_upsert_replaces_document_by_song(spark, store, saved):
    store.table(schemas.REQUEST_HISTORY).upsert(
        spark.createDataFrame([(["b"], "a")], ["songs", "song"])
    )
    ((documents_df, options),) = saved
    assert documents_df.first().asDict() == {"_id": "a", "vectors": ["b"]}
    assert options == {
        "format": "mongodb",
        "mode": "append",
        "connection.uri": DATABASE,
        "collection": "historyRequests",
        "operationType": "replace",
        "idFieldList": "_id",
        "writeConcern.w": "majority",
    }


def test_uri_fragment_overrides_target_collection_and_database(spark, empty_dir, saved):
    store = Store(
        spark,
        empty_dir,
        f"{DATABASE}#song_vectors=factors&sampled_triplets=dev/triplets",
    )
    for spec in schemas.SONG_VECTORS, schemas.SAMPLED_TRIPLETS, schemas.TRIPLETS:
        store.table(spec).replace(spark.createDataFrame([], spec.schema))
    targets = [
        (options["connection.uri"], options.get("database"), options["collection"])
        for _, options in saved
    ]
    assert targets == [
        (DATABASE, None, "factors"),
        (DATABASE, "dev", "triplets"),
        (DATABASE, None, "triplets"),
    ]


def test_converts_document_ids_to_numeric_triplet_ids(store, load_from):
    ids = [
        "7",
        "5ab000000102030405fffffe",
        "5ab000000102030405ffffff",
        "5ab000010102030405000000",
    ]
    read_options = load_from(
        [(document_id, f"user {n}", "song", "1") for n, document_id in enumerate(ids)]
    )
    triplets_df = store.read(schemas.TRIPLETS)
    assert (read_options["collection"], read_options["schema"].fieldNames()) == (
        "triplets",
        ["_id", "user", "song", "count"],
    )
    assert triplets_df.schema == schemas.TRIPLET
    assert [row[1] for row in collect_sorted_rows(triplets_df)] == [
        f"user {n}" for n in range(4)
    ]
    assert collect_sorted_rows(triplets_df)[0][0] == 7


def test_publishes_messages_as_kafka_records_in_order(spark, store, saved):
    messages_df = spark.createDataFrame(
        [(2, None, "y"), (1, "a", "x")],
        "msg_seq long, msg_key string, msg_value string",
    )
    store.topic("requests", BROKER).publish(messages_df.coalesce(1), "any label")
    ((records_df, options),) = saved
    published = [
        (row.key, row.value, row.headers[0].value) for row in records_df.collect()
    ]
    assert published == [("a", "x", b"1"), (None, "y", b"2")]
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "requests",
    }


def test_reads_kafka_records_as_messages_in_order(store, load_from):
    now = datetime(2025, 2, 1, tzinfo=UTC)
    records = [
        ("é".encode(), b"third", 0, 1, now),
        (None, b"second", 1, 0, now),
        (b"a", b"first", 0, 0, now),
    ]
    read_options = load_from(records, KAFKA_RECORD_SCHEMA)
    messages_df = store.topic("requests", f"{BROKER}/other").read()
    assert messages_df.drop("msg_order").schema == schemas.MESSAGE
    assert [row[1:3] for row in collect_sorted_rows(messages_df)] == [
        ("a", "first"),
        (None, "second"),
        ("é", "third"),
    ]
    assert (read_options["subscribe"], read_options["kafka.bootstrap.servers"]) == (
        "other",
        "broker.invalid:9092",
    )


@pytest.mark.parametrize("scale", [None, "at_scale"])
def test_filters_late_requests_by_arrival_order_across_partitions(
    store, load_from, folder, request, scale
):
    if scale:
        request.getfixturevalue(scale)
    now = datetime(2025, 2, 1, tzinfo=UTC)
    records = [
        (b"hit", b"17384000007", 0, 900, now),
        (b"rare", b"17384000017", 1, 5, now + timedelta(seconds=1)),
        (b"late", b"17384000007", 2, 0, now + timedelta(seconds=1)),
    ]
    read_options = load_from(records, KAFKA_RECORD_SCHEMA)
    messages_df = store.topic("requests", BROKER).stream(folder, skip_backlog=True)
    assert {
        row.song
        for row in gate.filter_on_time_requests(gate.decode(messages_df)).collect()
    } == {"hit", "rare"}
    assert (read_options["subscribe"], read_options["startingOffsets"]) == (
        "requests",
        "latest",
    )
