"""Test writing WARC files and locating corrupt records. All pages and corruption are synthetic."""

import gzip
import hashlib
import re
import shutil
from pathlib import Path

import pytest

from playlens.llm import fixity, warc
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    add_conflicting_columns,
)

NESTED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <nested>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
PAGES = [
    *(
        (f"https://site.invalid/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, NESTED_WARC_RECORD])
    ),
    (None, "no address"),
    ("https://site.invalid/é \r\nContent-Length: 1", "a hostile address"),
    *[("https://site.invalid/twice", "repeated")] * 2,
    *((f"https://site.invalid/page/{n}", generate_text(n, 80)) for n in range(200)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("an archive")
    write_stats = warc.write(
        add_conflicting_columns(
            spark.createDataFrame(PAGES, "url string, html string")
        ),
        str(folder),
    )
    assert sum(row.n_records for row in write_stats.collect()) == len(PAGES)
    first_file = min(folder.glob("*.gz"))
    (folder / "plain.warc").write_bytes(gzip.decompress(first_file.read_bytes()))
    return folder


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(fixity, "SPAN_BITS", (0, 11, 14, 62))


def read_warc_records(path):
    return list(warc.records(str(path.parent), path.name))


def corrupt_byte(path, offset):
    data = bytearray(path.read_bytes())
    data[offset] ^= 0x10
    path.write_bytes(data)


def run_audit(spark, **folders):
    return fixity.audit_replicas(
        {
            name: fixity.build_merkle_trees(spark, str(folder))
            for name, folder in folders.items()
        }
    )


def test_pages_round_trip_and_records_cover_files_contiguously(archive):
    contents = []
    for path in archive.glob("*.gz"):
        data, offset = path.read_bytes(), 0
        for record in read_warc_records(path):
            record_bytes = data[offset : offset + record.length]
            assert (record.offset, record.digest) == (
                offset,
                hashlib.sha256(record_bytes).digest(),
            )
            header, content = (
                gzip.decompress(record_bytes)
                .removesuffix(b"\r\n\r\n")
                .split(b"\r\n\r\n", 1)
            )
            assert re.findall(rb"\r\nContent-Length: (\d+)", header) == [
                b"%d" % len(content)
            ]
            contents.append((content.decode(), record.record_id))
            offset += record.length
        assert offset == len(data)
    assert sorted(html for html, _ in contents) == sorted(
        html or "" for _, html in PAGES
    )
    assert len({record_id for _, record_id in contents}) == len(PAGES)
    uncompressed = read_warc_records(archive / "plain.warc")
    compressed = read_warc_records(min(archive.glob("*.gz")))
    assert [record.record_id for record in uncompressed] == [
        record.record_id for record in compressed
    ]


@pytest.mark.parametrize("name", ["plain.warc", "pages-0000000.warc.gz"])
def test_corruption_at_any_offset_does_not_affect_adjacent_records(
    archive, tmp_path, name
):
    originals = read_warc_records(archive / name)[:3]
    for offset in range(originals[1].offset, originals[2].offset):
        (tmp_path / name).write_bytes(
            (archive / name).read_bytes()[: originals[2].offset + originals[2].length]
        )
        corrupt_byte(tmp_path / name, offset)
        first, corrupted, last = read_warc_records(tmp_path / name)
        assert (first, corrupted[:2], last) == (
            originals[0],
            originals[1][:2],
            originals[2],
        ) and corrupted.digest != originals[1].digest


def test_audit_reports_each_corrupt_record_and_visits_only_mismatched_subtrees(
    spark, archive, tmp_path, small_ranges, log
):
    mirror = Path(shutil.copytree(archive, tmp_path / "mirror"))
    bit_flipped, truncated, extended, emptied, uncompressed = sorted(mirror.glob("p*"))
    originals = {
        path: read_warc_records(path)
        for path in (bit_flipped, truncated, extended, emptied, uncompressed)
    }
    corrupt_byte(bit_flipped, originals[bit_flipped][30].offset + 50)
    corrupt_byte(uncompressed, originals[uncompressed][5].offset)
    truncated.write_bytes(truncated.read_bytes()[: originals[truncated][-2].offset + 9])
    original_size = extended.stat().st_size
    extended.write_bytes(extended.read_bytes() + b"junk")
    emptied.write_bytes(b"")

    problems = run_audit(spark, saved=archive, primary=archive, mirror=mirror).collect()
    corruptions = [
        (bit_flipped, 30, "altered"),
        (uncompressed, 5, "altered"),
        (truncated, -2, "altered"),
        (truncated, -1, "missing"),
    ]
    corruptions += [
        (emptied, index, "missing") for index in range(len(originals[emptied]))
    ]
    expected = [
        ("mirror", path.name, *originals[path][index][:3], problem)
        for path, index, problem in corruptions
    ]
    assert to_multiset(row[:-1] for row in problems) == to_multiset(
        [*expected, ("mirror", extended.name, original_size, 4, None, "unexpected")]
    )
    assert all(row.sound_replicas == ["saved", "primary"] for row in problems)
    ranges = {(row.file, row.offset >> 11) for row in problems}
    assert f"{len(ranges)} nodes of level 1 differ" in log.text


def test_mismatch_between_two_replicas_is_reported_as_disputed(
    spark, archive, tmp_path, at_scale
):
    mirror = Path(shutil.copytree(archive, tmp_path / "mirror"))
    corrupt_byte(mirror / "plain.warc", 100)
    problems = run_audit(spark, one=archive, other=mirror).select(
        "replica", "offset", "problem"
    )
    assert to_multiset(problems) == to_multiset(
        [("one", 0, "disputed"), ("other", 0, "disputed")]
    )


def test_audit_stops_early_when_merkle_roots_match(spark, archive, tmp_path, log):
    fixity.build_merkle_trees(spark, str(archive), str(tmp_path / "saved"))
    trees = {
        "saved": fixity.read_merkle_trees(spark, str(tmp_path / "saved")),
        "now": fixity.build_merkle_trees(spark, str(archive)),
    }
    assert fixity.audit_replicas(trees).collect() == []
    assert re.findall(r"\d+ nodes of level \d", log.text) == ["0 nodes of level 3"]


def test_write_handles_empty_input_and_rejects_existing_archive(
    spark, archive, tmp_path
):
    empty_df = spark.createDataFrame([], "url string, html string")
    assert warc.write(empty_df, str(tmp_path / "empty")).collect() == []
    assert (
        run_audit(spark, one=tmp_path / "empty", other=tmp_path / "empty").collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write(empty_df, str(archive))
