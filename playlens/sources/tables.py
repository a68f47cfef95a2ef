"""Versioned Parquet tables that support overwrites and upserts with concurrent reads, and append-only logs.

Every write adds one immutable subdirectory, so a failed job leaves the table unchanged and readers
get snapshot isolation. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from playlens.operators import skew
from playlens.operators.sieve import prefilter_by_keys
from playlens.schemas import LONG, TableSpec, record
from playlens.session import will_be_broadcast
from playlens.sources.files import create_empty_df
from playlens.sources.folders import Folder

# Compact after this many upserts to keep reads cheap. The snapshot is rewritten instead only if the changes have
# reached this fraction of its size.
UPSERTS_PER_FOLD = 32
REWRITE_SHARE = 0.25

# Commit directories: <version>-snapshot, <version>-fold (compaction), <version>-upsert or <version>-upsert-<label>.
_SNAPSHOT = "snapshot"
_FOLD = "fold"
_UPSERT = "upsert"
_VERSION_DIGITS = 10
_ANY_VERSION = "?" * _VERSION_DIGITS
_CHANGE_FIELDS = record(change_no=LONG, is_deleted=BooleanType())


class Table(Protocol):
    """Common table interface for all storage backends."""

    def read(self) -> DataFrame: ...

    def version(self) -> object: ...

    def replace(self, rows: DataFrame) -> None: ...

    def upsert(self, rows: DataFrame) -> None: ...


class ParquetTable:
    """A merge-on-read table consisting of the latest snapshot and all subsequent upserts.

    Before the first write, reads return the result of ``initial``, or an empty DataFrame if that is None.
    """

    def __init__(
        self,
        parent: Folder,
        spec: TableSpec,
        initial: Callable[[], DataFrame | None] = lambda: None,
    ) -> None:
        self.folder = parent / spec.name
        self.spec = spec
        self._initial = initial

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every commit."""
        commits = self.folder.children(last=1)
        return int(commits[-1].split("-")[0]) if commits else 0

    def read(self) -> DataFrame:
        spark, schema, (snapshot, change_dirs) = (
            self.folder.spark,
            self.spec.schema,
            self._current(),
        )
        if snapshot:
            base_df = spark.read.schema(schema).parquet(snapshot.path)
        else:
            # If there are changes but no snapshot, the table started empty.
            initial_df = None if change_dirs else self._initial()
            base_df = (
                create_empty_df(spark, schema) if initial_df is None else initial_df
            )
        if not change_dirs:
            return base_df
        unchanged_df = self._without(base_df, self._read_changes(change_dirs)).select(
            schema.fieldNames()
        )
        return unchanged_df.unionByName(
            self._latest(change_dirs)
            .filter("NOT is_deleted")
            .select(schema.fieldNames())
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows.select(self.spec.schema.fieldNames()), _SNAPSHOT)

    def upsert(
        self, rows: DataFrame, delete_when: Column | None = None, label: str = ""
    ) -> None:
        """Insert or update ``rows``, which must be unique by key.

        Rows matching ``delete_when`` delete their key instead. Only the changes are written, and empty input
        creates no commit. ``label`` is recorded with the commit for :meth:`has_applied`.
        """
        changes_df = rows.select(
            *self.spec.schema.fieldNames(),
            F.lit(self.version() + 1).cast(LONG).alias("change_no"),
            (F.lit(False) if delete_when is None else delete_when).alias("is_deleted"),
        )
        observation = Observation()
        with self.folder.temporary() as staging_dir:
            changes_df.observe(observation, F.count("*").alias("n_rows")).write.parquet(
                staging_dir.path
            )
            if observation.get["n_rows"]:
                self._tidy()
                self.folder.adopt(
                    self._next_name(_build_upsert_name(label)), staging_dir
                )

    def has_applied(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return bool(self.folder.children(f"{_ANY_VERSION}-{_build_upsert_name(label)}"))

    def superseded(self) -> list[str]:
        """List paths that new readers no longer need, for a retention job to delete. The library never deletes them.

        Labelled upserts are excluded because :meth:`has_applied` relies on their directory names.
        """
        snapshot, change_dirs = self._current()
        unlabelled = (
            name
            for name in self.folder.children()
            if _parse_entry_kind(name) in (_SNAPSHOT, _FOLD, _UPSERT)
        )
        return [
            (self.folder / name).path
            for name in unlabelled
            if self.folder / name not in (snapshot, *change_dirs)
        ]

    def _current(self) -> tuple[Folder | None, list[Folder]]:
        """Return the latest snapshot and the changes since: at most one compaction and the upserts after it."""
        recent_commits = self.folder.children(last=UPSERTS_PER_FOLD + 1)
        change_dirs = []
        if len(recent_commits) > UPSERTS_PER_FOLD and {_SNAPSHOT, _FOLD}.isdisjoint(
            map(_parse_entry_kind, recent_commits)
        ):
            recent_commits = self.folder.children()
        for name in reversed(recent_commits):
            if _parse_entry_kind(name) == _SNAPSHOT:
                return self.folder / name, change_dirs
            change_dirs.append(self.folder / name)
            if _parse_entry_kind(name) == _FOLD:
                snapshots = self.folder.children(f"{_ANY_VERSION}-{_SNAPSHOT}")
                return (
                    self.folder
                    / max(snapshot for snapshot in snapshots if snapshot < name),
                    change_dirs,
                )
        return None, change_dirs

    def _tidy(self) -> None:
        """Snapshot or compact as needed before an upsert. Rewritten snapshots are sorted by key for data skipping."""
        snapshot, change_dirs = self._current()
        if len(change_dirs) < UPSERTS_PER_FOLD:
            if not snapshot and not change_dirs and self._initial() is not None:
                self.replace(self.read())
        elif (
            snapshot
            and sum(change_dir.size() for change_dir in change_dirs)
            < REWRITE_SHARE * snapshot.size()
        ):
            self._write(self._latest(change_dirs), _FOLD)
        else:
            self.replace(self.read().orderBy(*self.spec.key))

    def _without(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        key_cols = list(self.spec.key)
        if will_be_broadcast(changes_df.select(key_cols)) or skew.is_too_small_for_skew(
            changes_df
        ):
            return rows.join(changes_df, key_cols, "left_anti")
        n_changes = changes_df.count()
        candidates_df, unchanged_df = prefilter_by_keys(
            rows, changes_df, n_changes, key_cols
        )
        return unchanged_df.unionByName(
            skew.hash_join(
                candidates_df,
                changes_df.select(key_cols),
                n_changes,
                key_cols,
                "left_anti",
            )
        )

    def _read_changes(self, change_dirs: list[Folder]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            StructType([*self.spec.schema, *_CHANGE_FIELDS])
        )
        return reader.parquet(*(change_dir.path for change_dir in change_dirs))

    def _latest(self, change_dirs: list[Folder]) -> DataFrame:
        changes_df = self._read_changes(change_dirs)
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.spec.key).orderBy(F.desc("change_no"))
        )
        return (
            changes_df.withColumn("age", recency_rank).filter("age = 1").drop("age")
            if len(change_dirs) > 1
            else changes_df
        )

    def _next_name(self, kind: str) -> str:
        return f"{self.version() + 1:0{_VERSION_DIGITS}d}-{kind}"

    def _write(self, rows: DataFrame, kind: str) -> None:
        self.folder.publish(self._next_name(kind), rows.write.format("parquet"))


def _parse_entry_kind(name: str) -> str:
    return name.split("-", 1)[1]


def _build_upsert_name(label: str) -> str:
    return f"{_UPSERT}-{quote(label, safe='')}" if label else _UPSERT


class ParquetLog:
    """An append-only table with idempotent writes, keyed by batch label."""

    def __init__(self, parent: Folder, spec: TableSpec) -> None:
        self.folder = parent / spec.name
        self.schema = spec.schema

    def append(self, rows: DataFrame, label: str) -> None:
        if not (self.folder / label).exists():
            self.folder.publish(
                label, rows.select(self.schema.fieldNames()).write.format("parquet")
            )

    def read(self, *labels: str) -> DataFrame:
        """Read the batches with the given labels, or the whole log if none are given."""
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, self.schema)
        paths = [(self.folder / label).path for label in labels] or [self.folder.path]
        return self.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
