"""Test token id encoding, decoding and storage against the tokenizers library applied to whole texts."""

import hashlib
import json
import os
import subprocess
import sys
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyarrow import orc

from playlens.llm import bpe, queries, token_store, tokens
from playlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from playlens.llm.tokens import LibraryEncoder, resolve_tokenizer_path
from tests import support
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    read_document_texts,
    tokenizer,
    add_conflicting_columns,
)

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *",.'!<|aZé日Σİ\u0301₁7🎵",
    "'s",
    "<|endoftext|>",
    "the",
]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3), max_size=20
).map("".join)


@cache
def encoder(kind, name):
    return kind(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("kind", [LibraryEncoder, bpe.BpeCodec])
@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(strategies.lists(TEXT_STRATEGY | strategies.none(), max_size=5))
def test_chunked_encoding_matches_whole_text_encoding(kind, name, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_CHUNKS", 20)
        ids, offsets = encoder(kind, name).encode(
            pa.array(["skipped", *texts], pa.string())[1:], end_id=0
        )
    expected = [[*encode_with_reference_tokenizer(name, text), 0] for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_entries():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (11, 23): (3, 1123)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [1, 23]
    assert bpe.merge_symbols([1, 1, 1], merges) == [11, 1]
    assert bpe.merge_symbols([1, 1, 2, 3, 1, 2], merges) == [1123, 12]


@pytest.mark.parametrize("data_dir", ["tiny", "odd"], indirect=True)
def test_bpe_round_trip_matches_reference_tokenizer(spark, data_dir):
    encoded = [
        (doc_id, encode_with_reference_tokenizer(WORD_TOKENIZER, text))
        for doc_id, text in read_document_texts(data_dir)
    ]
    assert to_multiset(queries.bpe_round_trip(spark, data_dir)) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer(WORD_TOKENIZER).decode(ids, False)),
        )
        for doc_id, ids in encoded
    )


def test_byte_level_bpe_round_trips_all_texts_and_skips_unknown_ids(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    malformed_df = spark.createDataFrame(
        [(-1, None), (-2, [64, None, -3, 10**6, 65, 127])],
        "doc_id long, ids array<int>",
    )
    decoded_df = bpe.decode(
        bpe.encode(
            add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), path
        ).union(malformed_df),
        path,
    )
    assert to_multiset(decoded_df) == to_multiset(
        [
            (-1, ""),
            (-2, "ab\ufffd"),
            *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS),
        ]
    )


def test_runs_without_package_installed_on_executors(tiny_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(tokens.__file__).parents[2])!r})
from playlens.llm import queries
from playlens.session import build_session
print(queries.bpe_round_trip(build_session("local[1]"), {tiny_dir!r}).count())
"""
    env = os.environ | {"PYTHONPATH": ""}
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, timeout=300
    )
    assert int(stdout) == len(read_document_texts(tiny_dir))


def test_rejects_unsupported_tokenizer_configs(spark, tmp_path):
    config = json.loads(tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        LibraryEncoder.shared(spark, str(tmp_path / "prefixing.json"))
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.Vocabulary(config)


@pytest.mark.parametrize("data_dir", ["tiny", "odd"], indirect=True)
def test_token_ids_are_stored_contiguously_in_doc_id_order(
    spark, data_dir, like_a_cluster
):
    stored = sorted(
        queries.stored_token_ids(spark, data_dir).collect(), key=lambda row: row.start
    )
    encoded = [
        (doc_id, [*encode_with_reference_tokenizer(BYTE_TOKENIZER, text), 0])
        for doc_id, text in read_document_texts(data_dir)
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in encoded
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored
    ) == to_multiset(expected)
    assert [row.start for row in stored] == [
        0,
        *(row.start + row.n_tokens for row in stored[:-1]),
    ]
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in stored]
    assert sort_keys == sorted(sort_keys)


def test_orc_stripes_are_read_in_parallel_and_indexes_prune_row_groups(spark, tmp_path):
    rows = [(2 * n, generate_text(n, 12)) for n in reversed(range(12_000))]
    layout = token_store.StorageLayout(
        stripe_bytes=2**16, compression="none", bloom_false_positives=0.001
    )
    path = str(tmp_path / "store")
    token_store.write(
        add_conflicting_columns(documents(spark, rows)),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        layout=layout,
    )
    files = sorted(Path(path, "tokens").glob("part-*"))
    assert all(orc.ORCFile(file).nstripes > 1 for file in files)
    table = pa.concat_tables(map(orc.read_table, files))
    assert table["doc_id"].to_pylist() == list(range(0, 24_000, 2))
    assert sum(file.stat().st_size for file in files) < 4 * sum(
        table["n_tokens"].to_pylist()
    )

    def count_scanned_rows(*doc_ids):
        result_df = token_store.read_by_doc_ids(spark, path, doc_ids)
        expected = {
            doc_id: [*encode_with_reference_tokenizer(BYTE_TOKENIZER, text), 0]
            for doc_id, text in rows
            if doc_id in doc_ids
        }
        assert {row.doc_id: row.ids for row in result_df.collect()} == expected
        scan = (
            result_df._jdf.queryExecution()
            .executedPlan()
            .executedPlan()
            .plan()
            .collectLeaves()
            .head()
        )
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(5000) <= 1000
    # Odd ids fall within the min/max ranges of many row groups, so only the Bloom filters can prune those groups.
    assert count_scanned_rows(5000, *range(1, 24_000, 3000)) <= 1000
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": 2**15}):
        partition_ids = (
            token_store.read(spark, path).selectExpr("spark_partition_id()").collect()
        )
    assert len(partition_ids) == len(rows) and len(set(partition_ids)) > len(files)
