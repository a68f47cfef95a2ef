"""Watch a live topic: print the size and the first messages of every batch that arrives."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from playlens.session import build_session, log_to_console, new_scratch_path
from playlens.sources.folders import Folder
from playlens.sources.topics import REQUEST_TOPIC, open_topic
from playlens.streaming.batches import LIVE_INTERVAL_SECONDS, running
from playlens.streaming.monitor import FirstBatchListener, start_monitor


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playlens-watch", description=__doc__)
    parser.add_argument(
        "--stream", required=True, help="folder or kafka://host:port of the topic"
    )
    parser.add_argument(
        "--topic", default=REQUEST_TOPIC, help=f"default: {REQUEST_TOPIC}"
    )
    parser.add_argument(
        "--from-start",
        action="store_true",
        help="include the messages that are already there",
    )
    parser.add_argument(
        "--first",
        action="store_true",
        help="end after the first batch that holds a message",
    )
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    args = parser.parse_args(argv)

    log_to_console()
    spark = build_session(args.master)
    checkpoint = Folder(spark, new_scratch_path(spark))
    messages = open_topic(spark, args.stream, args.topic).stream(
        checkpoint, skip_backlog=not args.from_start
    )
    if args.first:
        FirstBatchListener(messages, checkpoint).wait()
        return
    with running(
        start_monitor(messages, checkpoint, interval_seconds=LIVE_INTERVAL_SECONDS)
    ) as monitor:
        monitor.awaitTermination()


if __name__ == "__main__":
    main()
