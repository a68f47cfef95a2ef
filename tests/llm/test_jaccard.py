"""Test near-duplicate detection against brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from playlens.llm import components, jaccard, queries, queries_sql
from playlens.llm.batches import sizes_to_offsets
from playlens.llm.jaccard import Similarity, divide_skip
from playlens.llm.jaccard.parity import ParityBitmaps
from playlens.llm.jaccard.shards import ShardedIndex
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    to_multiset,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import executed_plans

SET_STRATEGY = strategies.sets(strategies.integers(-9, 9), min_size=1)
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def find_components_brute_force(rows, similarity=Similarity()):
    """Return (doc_id, n_shingles, component_id, n_links) for each row, and the number of components."""
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(set_a) + len(set_b) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (
                (merged := groups[a] | groups[b]) if a not in groups[b] else ()
            ):
                groups[member] = merged
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return list(
        zip((row[0] for row in rows), map(len, shingle_sets), component_ids, n_links)
    ), len(set(map(frozenset, groups)))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows():
    """Build rows with a large group straddling the threshold, a transitive chain, a shared passage and exact ties."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(200)]
    texts = [
        apply_random_edits(generate_text(20, 70), rng.randrange(5), rng)
        for _ in range(120)
    ]
    texts += [" ".join(words[start : start + 32]) for start in range(0, 120, 4)]
    texts += [
        " ".join(words[150 : 150 + length]) for length in (12, 13, 16, 17, 21, 22)
    ]
    texts += [
        f"{generate_text(21, 40)} {generate_text(100 + n, n % 25)}" for n in range(60)
    ]
    texts += [generate_text(22, 30)] * 40
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts, 1000)]


@pytest.mark.parametrize("probe_cost", [0.0, 0.3, 1e9])
@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(
    strategies.lists(SET_STRATEGY, min_size=1, max_size=25),
    SET_STRATEGY,
    strategies.randoms(use_true_random=False),
)
def test_overlap_search_matches_brute_force_for_any_posting_list_split(
    probe_cost, sets, query, rng
):
    min_overlap = np.array([rng.randint(1, 6) for _ in sets]) + rng.randint(0, 3)
    candidate_mask = np.array([rng.random() < 0.9 for _ in sets])
    index = divide_skip.InvertedIndex(
        np.array([t for s in sets for t in s]), sizes_to_offsets(list(map(len, sets)))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divide_skip, "PROBE_COST", probe_cost)
        patch.setattr(divide_skip, "_PROBES_AT_ONCE", 2)
        patch.setattr(divide_skip, "_LONGEST_UNFILTERED", rng.choice([0, len(sets)]))
        matches = divide_skip.OverlapSearch(
            index, np.array(list(query)), min_overlap
        ).among(candidate_mask)
    assert matches.tolist() == [
        i
        for i, tokens in enumerate(sets)
        if candidate_mask[i] and len(tokens & query) >= min_overlap[i]
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    strategies.lists(
        strategies.sets(strategies.integers(-200, 200), min_size=1),
        min_size=2,
        max_size=10,
    )
)
def test_parity_bitmaps_give_upper_bound_on_overlap(sets):
    query, *candidates = sets
    bitmaps = ParityBitmaps(
        np.array([t for s in candidates for t in s]),
        np.array(list(map(len, candidates))),
    )
    assert all(
        bitmaps.most_overlap(np.array(list(query)))
        >= [len(query & candidate) for candidate in candidates]
    )


def test_prunes_most_candidates_just_below_threshold_before_heap_merge(monkeypatch):
    rng = np.random.default_rng(1)
    original_merge_skip = divide_skip.merge_skip
    candidate_counts = []

    def spy_merge_skip(lists, weights, threshold):
        candidate_counts.append(len(set().union(*lists)))
        return original_merge_skip(lists, weights, threshold)

    monkeypatch.setattr(divide_skip, "merge_skip", spy_merge_skip)
    base_tokens = rng.integers(-(2**63), 2**63, 200)
    sets = [rng.choice(base_tokens, 160, replace=False) for _ in range(1000)]
    index = divide_skip.InvertedIndex(
        np.concatenate(sets), sizes_to_offsets([160] * len(sets))
    )
    min_overlap = Similarity().needed_overlap(160, index.sizes)
    matches = divide_skip.OverlapSearch(index, sets[0], min_overlap).among(
        np.ones(len(sets), bool)
    )
    assert matches.tolist() == [
        i
        for i, tokens in enumerate(sets)
        if np.isin(tokens, sets[0]).sum() >= min_overlap[i]
    ]
    assert max(candidate_counts) < len(sets) / 20


def test_near_duplicate_report_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.near_copy_components(spark, small_dir),
        queries_sql.NEAR_COPY_COMPONENTS,
        small_dir,
    )


def test_groups_and_link_counts_are_exact_across_many_shards(spark, like_a_cluster):
    groups_df = jaccard.near_copy_groups(
        add_conflicting_columns(documents(spark, make_edge_case_rows())),
        count_links=True,
    )
    assert to_multiset(groups_df) == to_multiset(
        find_components_brute_force(make_edge_case_rows())[0]
    )


def test_deduplicate_keeps_one_unchanged_row_per_group_with_custom_threshold(spark):
    similarity = Similarity(words=3, percent=85)
    input_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected, n_groups = find_components_brute_force(make_edge_case_rows(), similarity)
    deduplicated = to_multiset(jaccard.deduplicate(input_df, similarity))
    assert deduplicated <= to_multiset(input_df) and deduplicated.total() == n_groups
    assert {row[0] for row in deduplicated} == {row[2] for row in expected}


def test_routes_small_fraction_of_large_group_to_each_shard(spark, monkeypatch):
    monkeypatch.setattr("playlens.llm.jaccard.shards.SHINGLES_PER_SHARD", 20_000)
    original_spanning_links = ShardedIndex.spanning_links
    routes_per_shard = []
    rng = random.Random(1)

    def spy_spanning_links(index, rows, routes):
        routes_per_shard.extend(
            row["count"] for row in routes.groupBy("block").count().collect()
        )
        return original_spanning_links(index, rows, routes)

    monkeypatch.setattr(ShardedIndex, "spanning_links", spy_spanning_links)
    duplicates_df = documents(
        spark,
        [
            (n, f"{apply_random_edits(generate_text(9, 150), 1, rng)} own{n}")
            for n in range(1500)
        ],
    )
    assert {
        row.component_id for row in jaccard.near_copy_groups(duplicates_df).collect()
    } == {0}
    assert len(routes_per_shard) > 8 and max(routes_per_shard) < 1500 / 10


def test_salts_leader_replicated_to_many_shards(spark, at_scale, monkeypatch):
    monkeypatch.setattr("playlens.llm.jaccard.shards.SHINGLES_PER_SHARD", 1)
    with executed_plans(spark) as plans:
        rows = jaccard.near_copy_groups(
            documents(spark, [(n, generate_text(9, 40)) for n in range(40)])
        ).collect()
    assert [row.component_id for row in rows] == [0] * 40
    assert any(
        re.search(r"hashpartitioning\(row_id#\w+, row_id_salt", plan) for plan in plans
    )


def test_connected_components_of_long_chain_and_star_graph(spark, like_a_cluster):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((-1, -n) for n in range(2, 200)),
        (900, 900),
    ]
    random.Random(2).shuffle(edges)
    labels = components.connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    members = {
        label: {node for node, node_label in labels if node_label == label}
        for _, label in labels
    }
    assert sorted(members.values(), key=min) == [
        set(range(-199, 0)),
        set(range(301)),
        {900},
    ]
    assert len(labels) == 501


@pytest.mark.parametrize("wrong", [{"words": 0}, {"percent": 0}, {"percent": 101}])
def test_rejects_invalid_similarity_parameters(wrong):
    with pytest.raises(ValueError):
        Similarity(**wrong)
