"""Replay an archived table as a stream, for backfills and dry runs."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.functions.chance import summable_hash
from playlens.operators.ordering import (
    quantile_boundaries,
    row_index_in_partition,
    with_slice,
)
from playlens.sources.files import CSV_DIALECT, InputTable
from playlens.sources.folders import Folder
from playlens.streaming.batches import running

# An archive is split into a few deliveries (chunks), or more if needed to bound the micro-batch size.
MIN_DELIVERIES = 3
ROWS_PER_DELIVERY = 500_000_000
FILES_PER_BATCH = 4000

WAITING, DELIVERED = "waiting", "delivered"

# Starts a streaming query on the given streaming DataFrame.
Consumer = Callable[[DataFrame], StreamingQuery]
Condition = Callable[[], bool]


class Replay:
    """Replay all rows of ``archive``, unchanged, in chunks (deliveries) added to a watched folder one at a time.

    With ``order``, deliveries are range-partitioned by that column. If ``rows_per_file`` is also set, each
    delivery is one sorted file of at most that many rows. With ``text_column``, only that column is written,
    as lines of text files. With ``as_csv``, deliveries are sorted, headerless CSV files, and values must not
    contain line breaks.

    Reusing the folder of an earlier replay resumes it and ingests any rows appended in ``order`` since then.
    Raises ``ValueError`` if the archive has changed in any other way.
    """

    def __init__(
        self,
        archive: DataFrame,
        folder: Folder,
        order: str | None = None,
        text_column: str | None = None,
        rows_per_file: int = 0,
        as_csv: bool = False,
    ) -> None:
        self._waiting = (folder / WAITING).create()
        self._delivered = (folder / DELIVERED).create()
        self._format = "csv" if as_csv else "text" if text_column else "parquet"
        self._options = CSV_DIALECT | {"quoteAll": "true"} if as_csv else {}
        self._file_by_file = rows_per_file > 0
        self._schema = (archive.select(text_column) if text_column else archive).schema
        new_df, n_new, ingestion_name = self._new_rows(archive, order)
        if n_new:
            chunked_df = _with_delivery(new_df, n_new, order)
            chunked_df = (
                chunked_df.orderBy("delivery", order)
                if self._file_by_file or as_csv
                else chunked_df
            )
            columns = (
                [_escape_leading_bom(F.col(text_column))]
                if text_column
                else archive.columns
            )
            writer = (
                chunked_df.select(*columns, "delivery")
                .write.format(self._format)
                .options(**self._options)
            )
            self._waiting.publish(
                ingestion_name,
                writer.partitionBy("delivery").option(
                    "maxRecordsPerFile", rows_per_file
                ),
            )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        reader = self._delivered.spark.readStream.format(self._format).schema(
            self._schema
        )
        return reader.load(
            self._delivered.path, recursiveFileLookup=True, **self._options
        )

    def n_intakes(self) -> int:
        """Return the number of replays in this folder, including this one, that ingested new rows."""
        return len(self._waiting.children())

    def feed(
        self,
        query: StreamingQuery,
        deliveries: int | None = None,
        until: Condition = lambda: False,
    ) -> None:
        """Release the next ``deliveries`` chunks (all by default), waiting for ``query`` to process each one.

        Stops early as soon as ``until`` returns True.
        """
        query.processAllAvailable()
        for name, delivery in islice(self._due(), deliveries):
            if until():
                return
            self._delivered.adopt(name, delivery)
            query.processAllAvailable()

    def run(
        self,
        consumer: Consumer,
        deliveries: int | None = None,
        until: Condition = lambda: False,
    ) -> None:
        """Start ``consumer``, replay the deliveries to it, then stop it."""
        with running(consumer(self.stream())) as query:
            self.feed(query, deliveries, until)

    def run_with_restart(self, consumer: Consumer, after_deliveries: int = 1) -> None:
        """Like :meth:`run`, but stop ``consumer`` early once and resume it from its checkpoint.

        This makes a long backfill fail fast if checkpoint recovery does not work.
        """
        self.run(consumer, after_deliveries)
        self.run(consumer)

    def _new_rows(
        self, archive: DataFrame, order: str | None
    ) -> tuple[DataFrame, int, str]:
        """Return the rows not yet ingested, their count, and a name for this ingestion.

        The name encodes the row count, checksum and high-water mark of the whole archive so far.
        """
        ingestions = self._waiting.children(last=1)
        position = F.col(order) if order else F.lit(0)
        prev_count, prev_checksum, high_water_mark = (
            map(int, ingestions[0].split("_")) if ingestions else (0, 0, None)
        )
        is_ingested = (
            F.lit(False) if high_water_mark is None else position <= high_water_mark
        )
        row_hash = summable_hash(
            *archive.columns, *(F.col(name).isNull() for name in archive.columns)
        )
        n_ingested, ingested_checksum, n_rows, total_checksum, max_position = (
            archive.agg(
                F.count_if(is_ingested),
                F.sum(F.when(is_ingested, row_hash)),
                F.count("*"),
                F.sum(row_hash),
                F.max(position),
            ).first()
        )
        if (n_ingested, ingested_checksum or 0) != (prev_count, prev_checksum):
            raise ValueError(
                f"{self._waiting.path} holds the replay of another archive; use a new store for this one"
            )
        return (
            archive.filter(~is_ingested),
            n_rows - n_ingested,
            f"{n_rows:019d}_{total_checksum}_{max_position}",
        )

    def _due(self) -> Iterator[tuple[str, Folder]]:
        """Yield the target name and source location of each pending delivery, in order."""
        for ingestion in self._waiting.children():
            for part in sorted(
                (self._waiting / ingestion).children(), key=_extract_numbers
            ):
                name = f"{ingestion.split('_')[0]}-{_extract_numbers(part)[0]:010d}"
                folder = self._waiting / ingestion / part
                if self._file_by_file:
                    for file in sorted(folder.children(), key=_extract_numbers):
                        yield f"{name}-{file}", folder / file
                else:
                    yield name, folder


def catch_up(table: InputTable, folder: Folder, consumer: Consumer) -> None:
    """Stream the unprocessed rows of an input table to ``consumer``, in no particular order.

    A folder of files is streamed in place, so a later run picks up any files added since.
    A single file must first be split into deliveries, which are staged in ``folder``.
    """
    if not table.source.is_folder():
        Replay(table.read(), folder).run_with_restart(consumer)
        return
    files_per_batch = min(
        max(len(table.read().inputFiles()) // MIN_DELIVERIES, 1), FILES_PER_BATCH
    )
    with running(consumer(table.stream(files_per_batch))) as query:
        query.processAllAvailable()


def _extract_numbers(name: str) -> list[int]:
    return [int(digits) for digits in re.findall("[0-9]+", name)]


def _escape_leading_bom(text: Column) -> Column:
    """Prepend a newline to text starting with a BOM (U+FEFF), which readers strip at the start of a file."""
    return F.when(text.startswith("\ufeff"), F.concat(F.lit("\n"), text)).otherwise(
        text
    )


def _with_delivery(archive: DataFrame, n_rows: int, order: str | None) -> DataFrame:
    n_deliveries = max(MIN_DELIVERIES, math.ceil(n_rows / ROWS_PER_DELIVERY))
    if order is not None:
        return with_slice(
            archive,
            order,
            quantile_boundaries(archive, n_rows, order, n_deliveries),
            "delivery",
        )
    # Each task distributes its rows over only a few deliveries to avoid writing small files.
    return archive.withColumn(
        "delivery",
        (F.spark_partition_id() + row_index_in_partition() % MIN_DELIVERIES)
        % n_deliveries,
    )
