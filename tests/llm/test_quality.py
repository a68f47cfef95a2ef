"""Test text metrics against a Python reference, quality filtering against labels, and rule ordering."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.llm import quality, queries, text_measures
from playlens.llm.quality import Rule
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_document_texts,
    uses_python,
    add_conflicting_columns,
    write_documents,
)
from tests.support import executed_plans, read_input_rows


def compute_metrics_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *base_metrics,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


@pytest.fixture(scope="module")
def repetitive_dir(tmp_path_factory):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "a\n", "#é\t"], [5, 1, 2], k=rng.randrange(80)))
        for _ in range(300)
    ]
    return write_documents(
        tmp_path_factory.mktemp("repetitive"),
        [*EDGE_CASE_ROWS, *enumerate(texts, 1000)],
    )


@pytest.mark.parametrize("data_dir", ["tiny", "repetitive"], indirect=True)
def test_base_metrics_match_brute_force(spark, data_dir):
    with executed_plans(spark) as plans:
        report = queries.quality_report(spark, data_dir).collect()
    expected = [
        (doc_id, *compute_metrics_brute_force(text))
        for doc_id, text in read_document_texts(data_dir)
    ]
    assert to_multiset(row[:-1] for row in report) == to_multiset(expected)
    assert not any(row.kept for row in report if row.base_failed) and not uses_python(
        plans
    )


def test_drops_low_quality_documents_and_keeps_clean_ones(spark, small_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(small_dir, "labels")
    }
    report = (
        queries.quality_report(spark, small_dir).filter("NOT base_failed").collect()
    )
    assert np.mean([row.kept for row in report if labels.get(row.doc_id) == 1]) >= 0.99
    assert np.mean([row.kept for row in report if labels.get(row.doc_id) == 0]) <= 0.1


def test_each_rule_rejects_its_target_defect_regardless_of_order(spark):
    words = generate_text(1, 60).split()
    expected = {
        " ".join(words): None,
        None: "too_short",
        " ".join(words + words[:20]): "repeated_passages",
        "\n".join(
            f"{word}\nall rights are reserved" for word in sorted(set(words))
        ): "repeated_lines",
        " ".join(f"{word} {word}" for word in words): "stuttering",
        " ".join(f"#{word}" for word in words): "symbols",
        " ".join(words).upper(): "shouting",
        " ".join(map(str, range(1000, 1060))): "few_letters",
        " ".join(word * 5 for word in words): "word_length",
    }
    input_df = add_conflicting_columns(documents(spark, enumerate(expected)))
    for rules in quality.RULES, quality.RULES[::-1]:
        results = quality.apply_quality_rules(input_df, rules, sample_size=0).collect()
        assert {row.text: row.failed_rule for row in results} == expected
        assert [row.doc_id for row in results if row.kept] == [0]


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    rules = [Rule(name, (), F.lit) for name in ("idle", "dear", "redundant", "cheap")]
    outcome_counts = {
        (False, True, True, True): 30,
        (False, True, False, False): 20,
        (False,) * 4: 50,
    }
    steps = quality.order_rules(rules, [3, 100, 2, 1], outcome_counts)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.3),
        ("dear", 20 / 70),
        ("redundant", 0),
        ("idle", 0),
    ]


def test_plan_puts_cheaper_rule_first_when_both_reject_same_rows(spark):
    expensive_rule = Rule(
        "dear",
        (text_measures.n_repeat_words,),
        lambda n_repeat_words: n_repeat_words > 0,
    )
    cheap_rule = Rule("cheap", (F.octet_length,), lambda size: size > 100)
    first, second = quality.plan(
        documents(spark, [(n, "la " * 5000 * (n % 2)) for n in range(100)]),
        [expensive_rule, cheap_rule],
    )
    assert (first.rule, first.rejection, second.rejection) == (cheap_rule, 0.5, 0)


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "fatal",
        (F.length,),
        lambda size: F.when(size < 5, F.raise_error("reached")).isNotNull(),
    )
    input_df = documents(spark, [(1, "tiny"), (2, generate_text(1, 30))])
    result_df = quality.apply_quality_rules(
        input_df, [quality.TOO_SHORT, raising_rule], sample_size=0
    )
    assert [row.doc_id for row in result_df.filter("kept").collect()] == [2]
