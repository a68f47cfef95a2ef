"""The recommendation application: train if asked, request the startup songs and serve the request topic."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playlens import schemas
from playlens.plans.inputs import create_live_model, read_ratings
from playlens.plans.training import retrain
from playlens.session import build_session, log_to_console
from playlens.sources.store import Store
from playlens.sources.tables import ParquetLog
from playlens.sources.topics import REQUEST_TOPIC, RESULT_TOPIC
from playlens.streaming.batches import LIVE_INTERVAL_SECONDS, running
from playlens.streaming.gate import start_gate
from playlens.streaming.producers import REQUEST_PAUSE_SECONDS, request_startup_songs
from playlens.streaming.server import update_history


def run(
    spark: SparkSession,
    data_dir: str,
    store_location: str | None = None,
    stream_location: str | None = None,
    train: str = "false",
    *,
    pause_seconds: float = REQUEST_PAUSE_SECONDS,
    keep_serving: bool = False,
    results_location: str | None = None,
) -> Store:
    """Run the application and return the store that holds its model and request history.

    ``store_location`` is a directory or a MongoDB URI (default: a new directory). ``stream_location`` is a
    directory or ``kafka://host:port`` (default: a directory in the store). The model is retrained first if
    ``train`` is "true" (case-insensitive). The run ends once the topic is drained, unless ``keep_serving`` is set.
    If ``results_location`` is given, responses are also published to the result topic at that location.
    """
    store = Store(spark, data_dir, store_location)
    if train.lower() == "true":
        retrain(store, read_ratings(store))
    serve_requests(
        store,
        stream_location,
        results_location,
        pause_seconds=pause_seconds,
        keep_serving=keep_serving,
    )
    return store


def serve_requests(
    store: Store,
    stream_location: str | None = None,
    results_location: str | None = None,
    *,
    pause_seconds: float = REQUEST_PAUSE_SECONDS,
    keep_serving: bool = False,
) -> None:
    """Publish the startup song requests and serve the request topic with the stored model; see :func:`run`."""
    work_dir = store.stream_folder("app")
    request_topic = store.topic(REQUEST_TOPIC, stream_location)
    result_topic = (
        store.topic(RESULT_TOPIC, results_location) if results_location else None
    )
    query = start_gate(
        request_topic.stream(work_dir / "checkpoint"),
        work_dir / "checkpoint",
        update_history(
            create_live_model(store), store.table(schemas.REQUEST_HISTORY), result_topic
        ),
        quarantine=ParquetLog(work_dir, schemas.INVALID_REQUESTS),
        interval_seconds=LIVE_INTERVAL_SECONDS if keep_serving else 0.0,
    )
    with running(query):
        request_startup_songs(
            store.source(schemas.STARTUP_SONGS), request_topic, pause_seconds
        )
        if keep_serving:
            query.awaitTermination()
        else:
            query.processAllAvailable()


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playlens-app", description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of input tables; never written to"
    )
    parser.add_argument(
        "--store", help="folder or MongoDB URI for the model and the history"
    )
    parser.add_argument(
        "--stream", help="folder or kafka://host:port of the request topic"
    )
    parser.add_argument(
        "--results",
        help="folder or kafka://host:port of a topic to send the answers to",
    )
    parser.add_argument(
        "--train", default="false", help="'true' to retrain the model first"
    )
    parser.add_argument(
        "--pause",
        type=float,
        default=REQUEST_PAUSE_SECONDS,
        help="seconds between startup requests",
    )
    parser.add_argument(
        "--keep-serving", action="store_true", help="stay up when the topic is drained"
    )
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    args = parser.parse_args(argv)

    log_to_console()
    spark = build_session(args.master)
    options = {
        "pause_seconds": args.pause,
        "keep_serving": args.keep_serving,
        "results_location": args.results,
    }
    store = run(spark, args.data, args.store, args.stream, args.train, **options)
    print(f"All requests are served; files are in {store.root.path}")


if __name__ == "__main__":
    main()
