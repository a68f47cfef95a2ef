"""Storage layer for job inputs and outputs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playlens.schemas import TABLE_NAME_MAPPINGS, TableSpec
from playlens.session import new_scratch_path, get_shared_root
from playlens.sources.documents import URI_SCHEMES, MongoCollection
from playlens.sources.files import InputTable, create_small_df
from playlens.sources.folders import Folder
from playlens.sources.tables import ParquetTable, Table
from playlens.sources.topics import Topic, open_topic

logger = logging.getLogger(__name__)


class Store:
    """A writable overlay on a read-only data directory.

    A table is read from ``data_dir`` until a job has written it to ``location``, so jobs that share a
    location see each other's output without modifying the input. ``location`` is a directory or a MongoDB
    URI; if omitted, output goes to a new directory under ``spark.checkpoint.dir``. With a database,
    job-maintained tables do not fall back to ``data_dir``, so they must be loaded first.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self._data = Folder(spark, data_dir)
        self._location = location
        self._in_database = location is not None and location.startswith(URI_SCHEMES)

    @cached_property
    def root(self) -> Folder:
        """The root directory for all file-based output."""
        if self._in_database:
            digest = hashlib.sha256(self._location.encode()).hexdigest()[:32]
            root = (
                Folder(self.spark, get_shared_root(self.spark)) / f"playlens-{digest}"
            )
        elif self._location is None:
            root = Folder(self.spark, new_scratch_path(self.spark))
        else:
            return Folder(self.spark, self._location)
        logger.info("any files of this job go to %s", root.path)
        return root

    def table(self, spec: TableSpec, required: bool = False) -> Table:
        """Open a table for reading or writing. A missing table is empty, or raises on read if ``required``."""
        if self._in_database:
            return MongoCollection(self.spark, self._location, self._as_kept(spec))
        return self.folder_table(spec, required)

    def folder_table(self, spec: TableSpec, required: bool = False) -> ParquetTable:
        """Open a Parquet table regardless of the backend, for callers that need labelled upserts or deletes."""
        return ParquetTable(
            self.root, self._as_kept(spec), lambda: self._initial(spec, required)
        )

    def name_tables(self, name_mappings: Mapping[str, str]) -> None:
        """Persist ``database/table`` name mappings for this and all later jobs. Mapped tables start empty."""
        ParquetTable(self.root, TABLE_NAME_MAPPINGS).replace(
            create_small_df(
                self.spark, list(name_mappings.items()), TABLE_NAME_MAPPINGS.schema
            )
        )
        self._names = dict(name_mappings)

    def holds(self, spec: TableSpec) -> bool:
        """Return whether a job has written this table."""
        return (
            not self.table(spec).read().isEmpty()
            if self._in_database
            else self.folder_table(spec).version() > 0
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current contents of a job-maintained table."""
        return self.table(spec, required=True).read()

    def source(self, spec: TableSpec) -> DataFrame:
        """Read input that only exists in the data directory, such as a raw file or a log."""
        return self.input_table(spec).read()

    def input_table(self, spec: TableSpec) -> InputTable:
        """Resolve a table's path and format in the data directory."""
        table = InputTable.find(self._data, spec)
        if table is None:
            raise FileNotFoundError(f"no table called {spec.name} in {self._data.path}")
        return table

    def save(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored contents."""
        table = self.table(spec)
        table.replace(rows)
        return table.read()

    def topic(self, name: str, location: str | None = None) -> Topic:
        """Open a message topic at ``location``, by default under the store's root directory."""
        return open_topic(self.spark, location or (self.root / "topics").path, name)

    def stream_folder(self, consumer: str) -> Folder:
        """Return the checkpoint and log directory for the given stream consumer."""
        return self.root / "streams" / consumer

    @cached_property
    def _names(self) -> dict[str, str]:
        mapping_table = ParquetTable(self.root, TABLE_NAME_MAPPINGS)
        return (
            dict(mapping_table.read().collect())
            if self._location and mapping_table.version()
            else {}
        )

    def _as_kept(self, spec: TableSpec) -> TableSpec:
        return replace(spec, name=self._names.get(spec.name, spec.name))

    def _initial(self, spec: TableSpec, required: bool) -> DataFrame | None:
        if spec.name in self._names:
            return None
        return (
            self.source(spec) if required or InputTable.find(self._data, spec) else None
        )
