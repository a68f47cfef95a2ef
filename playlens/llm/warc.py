"""Write pages to WARC files (ISO 28500) and scan possibly corrupt files for records.

Tasks stream files through PyArrow filesystems, so memory use stays low regardless of file size. An archive is a
directory, accessible to all executors, of ``.warc`` files or of ``.warc.gz`` files with one gzip member per record.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.batches import limit_batch_size
from playlens.session import materialize
from playlens.sources.folders import Folder

COMPRESSION_LEVEL = 1

_GZIP_BITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_ID = re.compile(rb"(?im)^WARC-Record-ID:[ \t]*(\S+)")
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*([0-9]{1,15})[ \t]*\r$")
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 2**22
_STEP_BYTES = 2**13
_MAX_HEADER_BYTES = 2**16


class Record(NamedTuple):
    """A byte range of the raw file and its SHA-256 digest. ``record_id`` is None if the range is corrupt."""

    offset: int
    length: int
    record_id: str | None
    digest: bytes


def write(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write each ``url, html`` row as a WARC resource record, one file per task. Returns ``file, n_records``.

    Null HTML is written as empty content and a null URL as ``about:blank``. Duplicate rows are kept, and other columns
    are ignored. Each file is committed atomically, so task retries are safe. ``folder`` must not contain any files.
    """
    if Folder(pages.sparkSession, folder).create().children():
        raise FileExistsError(f"{folder} is not empty")
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in limit_batch_size(batches, "html")
        )
        if (first_row := next(rows, None)) is None:
            return
        (fs, root), name = (
            open_folder(folder),
            f"pages-{TaskContext.get().partitionId():07d}.warc.gz",
        )
        temp_path = f"{root}/_pending-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as sink:
            for count, page in enumerate(chain([first_row], rows), start=1):
                record = _build_resource_record(
                    page["url"] or "about:blank",
                    page["html"] or b"",
                    timestamp,
                    f"{name}#{count}",
                )
                sink.write(zlib.compress(record, COMPRESSION_LEVEL, _GZIP_BITS))
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"file": [name], "n_records": [count]})

    contents = pages.select("url", F.col("html").cast("binary"))
    return materialize(
        contents.mapInArrow(write_partition, "file string, n_records bigint")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List an archive's non-empty files by name in a ``file`` column, distributed across tasks by file size."""
    listing = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return listing.select(F.substring_index("path", "/", -1).alias("file"))


def open_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        folder if urlparse(folder).scheme else os.path.abspath(folder)
    )


def records(folder: str, name: str) -> Iterator[Record]:
    """Yield records covering every byte of a file exactly once. After corrupt data, resume at the next valid record."""
    fs, root = open_folder(folder)
    magic, parse = (
        (_GZIP_MAGIC, _parse_member)
        if name.endswith(".gz")
        else (_WARC_MAGIC, _parse_plain)
    )
    with fs.open_input_file(f"{root}/{name}") as raw:
        source, offset, size = io.BufferedReader(raw, _BUFFER_BYTES), 0, raw.size()
        while offset < size:
            resync_offsets = (
                pos
                for pos in _find_magic_offsets(source, magic, offset + 1)
                if parse(source, pos, size)
            )
            end, record_id = parse(source, offset, size) or (
                next(resync_offsets, size),
                None,
            )
            yield Record(
                offset, end - offset, record_id, _hash_byte_range(source, offset, end)
            )
            offset = end


def _build_resource_record(
    url: str, content: bytes, timestamp: str, location: str
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {timestamp} {location}').urn}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(url, safe=_URI_PUNCTUATION),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(content).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, content, _BLANK_LINE])


def _extract_header(prefix: bytes) -> bytes:
    """Return the leading WARC header, including its terminating blank line, or empty bytes if there is none."""
    end = prefix.find(_BLANK_LINE) if prefix.startswith(_WARC_MAGIC) else -1
    return prefix[: end + len(_BLANK_LINE)] if end >= 0 else b""


def _parse_member(source: BinaryIO, offset: int, size: int) -> tuple[int, str] | None:
    """Return the end offset and id of the gzipped record at ``offset``, or None if it is invalid."""
    source.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_BITS)
    prefix = b""
    try:
        while not decompressor.eof and offset < size:
            chunk = source.read(_STEP_BYTES)
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
            offset += len(chunk) or size
    except zlib.error:
        return None
    record_id = decompressor.eof and _RECORD_ID.search(_extract_header(prefix))
    return (
        (offset - len(decompressor.unused_data), record_id[1].decode(errors="replace"))
        if record_id
        else None
    )


def _parse_plain(source: BinaryIO, offset: int, size: int) -> tuple[int, str] | None:
    """Return the end offset and id of the uncompressed record at ``offset``.

    Returns None if the header is invalid or the record does not match its ``Content-Length``.
    """
    source.seek(offset)
    header = _extract_header(source.read(_MAX_HEADER_BYTES))
    record_id = _RECORD_ID.search(header)
    length = _CONTENT_LENGTH.search(header)
    if (
        not (record_id and length)
        or (end := offset + len(header) + int(length[1]) + len(_BLANK_LINE)) > size
    ):
        return None
    source.seek(end - len(_BLANK_LINE))
    return (
        (end, record_id[1].decode(errors="replace"))
        if source.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _find_magic_offsets(source: BinaryIO, magic: bytes, offset: int) -> Iterator[int]:
    while source.seek(offset) and len(chunk := source.read(_STEP_BYTES)) >= len(magic):
        pos = chunk.find(magic)
        if pos >= 0:
            yield offset + pos
        offset += pos + 1 if pos >= 0 else len(chunk) - len(magic) + 1


def _hash_byte_range(source: BinaryIO, offset: int, end: int) -> bytes:
    source.seek(offset)
    digest = hashlib.sha256()
    for pos in range(offset, end, _BUFFER_BYTES):
        digest.update(source.read(min(_BUFFER_BYTES, end - pos)))
    return digest.digest()
