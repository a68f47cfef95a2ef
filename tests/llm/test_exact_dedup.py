"""Test exact deduplication against a pure-Python reference, and the Golomb coding used in its hash exchange."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from playlens.llm import exact_dedup, golomb, queries, queries_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    to_multiset,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

SKEWED_ROWS = [
    (n, "a  copied text" if n % 3 == 0 else generate_text(n % 250, 12))
    for n in range(200, 700)
]


def group_duplicates_brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for index, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), index == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@settings(deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(strategies.integers(0, 2**50) | strategies.just(0), max_size=50)
)
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_sorted_hashes_compress_close_to_entropy_bound():
    deltas = np.diff(np.sort(np.random.default_rng(1).integers(2**30, size=2**14)))
    assert (
        8 * len(golomb.encode(deltas)) / len(deltas) < 30 - 14 + math.log2(math.e) + 0.2
    )


def test_duplicate_report_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_copy_groups(spark, small_dir),
        queries_sql.EXACT_COPY_GROUPS,
        small_dir,
    )


@pytest.mark.parametrize("scale", [None, "like_a_cluster"])
def test_duplicate_groups_handle_edge_cases_skew_and_hash_collisions(
    spark, request, scale
):
    if scale:
        request.getfixturevalue(scale)
    rows = EDGE_CASE_ROWS + SKEWED_ROWS
    assert to_multiset(
        exact_dedup.find_duplicate_groups(
            add_conflicting_columns(documents(spark, rows))
        )
    ) == to_multiset(group_duplicates_brute_force(rows))


def test_deduplicate_does_not_modify_or_shuffle_retained_rows(spark, like_a_cluster):
    input_df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + SKEWED_ROWS))
    deduped_df = exact_dedup.deduplicate(input_df)
    rows = to_multiset(deduped_df)
    assert deduped_df.dtypes == input_df.dtypes and rows <= to_multiset(input_df)
    expected = [
        group[:1]
        for group in group_duplicates_brute_force(EDGE_CASE_ROWS + SKEWED_ROWS)
        if group[3]
    ]
    assert to_multiset(row[:1] for row in rows.elements()) == to_multiset(expected)
    plan_above_scan, scan = re.split(
        r"FileScan parquet \S*\[document", get_physical_plan(deduped_df)
    )
    assert (
        "Exchange" not in plan_above_scan and "Bucketed: true" in scan.splitlines()[0]
    )
