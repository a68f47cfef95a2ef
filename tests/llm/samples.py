"""Small test corpora and helpers. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlens.llm.tokens import resolve_tokenizer_path
from tests.support import read_input_rows

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Intermediate and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "block row_id row document n_bytes hash owner repository spans candidates masked kept failed_rule component first "
    "score lang_pred turn ids length offset start piece pool part text_sha256 is_dropped n_shingles n_words a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ta re mi lo su ken dor val ish um".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    " one",
    "one two three four",
    "one\ttwo  three\r\nfour",
    "one\u00a0two three\u2003 four\u0085 \u3000 five",
    "one two three four five",
    "12345 !!! ...",
    "\ufeffa mark, a \x00 and a \x01 inside\x1f them",
    "É é İ ΟΔΟΣ e\u0301 ﬁ ß 日本語のテキスト 🎵🎵 𝒳",
    "It's they'RE  <|endoftext|>  x<|startoftext|><|endoftext|> <|ENDOFTEXT|>\n\n\nend.  ",
    "x" * 30_000,
    "la " * 500,
    "the same line\nthe same line\n \n \nthe same line \n" + generate_text(1, 30),
    generate_text(2, 40_000),
    generate_text(3, 60),
    generate_text(3, 61),
    f"🎵 Write to ann.b@mail.example.com or +1 (555) 010-0199 with password = 'hunter2x9' {generate_text(4, 30)}",
]

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-5, generate_text(5, 50)),
    (2**62, generate_text(5, 50)),
    *[(100, generate_text(6, 50))] * 2,
    (100, generate_text(7, 50)),
    (None, generate_text(7, 50)),
    *[(None, generate_text(8, 50))] * 2,
    (None, None),
]


def to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from tuples of the leading columns, filling the remaining columns with nulls."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_documents(folder: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(to_arrow_table(rows), folder / "documents.parquet")
    return str(folder)


def read_document_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Return (doc_id, text) pairs, replacing null text with an empty string."""
    return [
        (row["doc_id"], row["text"] or "")
        for row in read_input_rows(data_dir, "documents")
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        assert (result.columns, to_multiset(result)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


def uses_python(plans: Iterable[str]) -> bool:
    return any(
        node in plan
        for plan in plans
        for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
