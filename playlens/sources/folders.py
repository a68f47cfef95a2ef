"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path wrapper providing the file system operations used by tables and topics."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> Folder:
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def children(self, pattern: str = "[^_.]*", last: int | None = None) -> list[str]:
        """List sorted names matching a glob (default: all not hidden from Spark), optionally only the ``last`` N."""
        file_system, path = (self / pattern)._resolve()
        statuses = file_system.globStatus(path) or []
        return [
            statuses[i].getPath().getName()
            for i in range(len(statuses))[-last if last else 0 :]
        ]

    def publish(self, name: str, writer: DataFrameWriter) -> None:
        """Write the new subdirectory ``name`` atomically, so readers never see partial output."""
        with self.temporary() as staging_dir:
            writer.save(staging_dir.path)
            self.adopt(name, staging_dir)

    @contextmanager
    def temporary(self, prefix: str = "_pending-") -> Iterator[Folder]:
        """Yield a randomly named subdirectory that is deleted on exit unless moved by :meth:`adopt`."""
        temp_dir = self / f"{prefix}{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            file_system, path = temp_dir._resolve()
            file_system.delete(path, True)

    def adopt(self, name: str, staging_dir: Folder) -> None:
        """Commit ``staging_dir`` as the new subdirectory ``name`` with a single rename."""
        file_system, target = (self / name)._resolve()
        if file_system.exists(target) or not file_system.rename(
            staging_dir._resolve()[1], target
        ):
            raise OSError(
                f"could not publish {staging_dir.path} as {(self / name).path}"
            )

    def pinned(self, name: str, value_factory: Callable[[], int]) -> int:
        """Return the integer stored under ``name``, computing and persisting it on first use for later runs."""
        marker_dir = self / name
        if not marker_dir.children():
            (marker_dir / str(value_factory())).create()
        return int(marker_dir.children()[0])

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
