"""Document quality rules with short-circuit evaluation, using only built-in Spark functions.

Rules are profiled on a sample and ordered by rejections per unit of time. Evaluation stops at a document's first
failing rule. The order affects the cost and which rule is reported, but never whether a document is kept.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.chance import DEFAULT_SEED
from playlens.functions.evaluation import prevent_pushdown
from playlens.llm import text_measures as measures
from playlens.llm.arrays import let
from playlens.llm.corpus import text_or_empty

logger = logging.getLogger(__name__)

SAMPLE_SIZE = 2_000

Measure = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """A named check. ``rejects`` takes a text's ``measures`` as ``bigint`` columns and is true if the text fails."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., Column]

    def fails(self, precomputed: Sequence[Measure] = ()) -> Column:
        """Build the failure predicate. ``precomputed`` measures are read from the columns named after them."""
        values = [
            F.col(m.__name__) if m in precomputed else _compute_measure(m)
            for m in self.measures
        ]
        return let(
            F.array(*values),
            lambda bound: self.rejects(*(bound[i] for i in range(len(values)))),
        )


TOO_SHORT = Rule("too_short", (measures.n_words,), lambda words: words < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages",
    (measures.n_repeat_words, measures.n_words),
    lambda repeats, words: 100 * repeats > 30 * words,
)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule(
        "repeated_lines",
        (measures.dup_line_chars, F.length),
        lambda repeats, chars: 100 * repeats > 30 * chars,
    ),
    Rule(
        "stuttering",
        (measures.n_stutters, measures.n_words),
        lambda repeats, words: 100 * repeats > 30 * words,
    ),
    Rule(
        "symbols",
        (measures.n_symbols, measures.word_chars),
        lambda symbols, chars: 100 * symbols > 8 * chars,
    ),
    Rule(
        "shouting",
        (measures.n_capitals, measures.word_chars),
        lambda capitals, chars: 100 * capitals > 50 * chars,
    ),
    Rule(
        "few_letters",
        (measures.n_letters, measures.word_chars),
        lambda letters, chars: 100 * letters < 40 * chars,
    ),
    Rule(
        "word_length",
        (measures.word_chars, measures.n_words),
        lambda chars, words: ~chars.between(2 * words, 15 * words),
    ),
)


class Step(NamedTuple):
    """A rule with its time per document and its rejection rate among sampled documents that pass all earlier rules."""

    rule: Rule
    nanoseconds: float
    rejection: float


def plan(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[Step]:
    """Order ``rules`` by profiling them on about ``sample_size`` documents. Costs exclude measures in ``report``."""
    fraction = min(sample_size / max(documents.count(), 1), 1.0)
    sample = _with_measures(
        documents.select("text").sample(fraction, DEFAULT_SEED), report
    )

    # Struct fields are evaluated in order, so the timestamps are taken just before and after the rule runs.
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
        "bigint"
    )
    trials = [
        F.struct(
            nano_time.alias("began"),
            rule.fails(report).alias("fails"),
            nano_time.alias("ended"),
        )
        for rule in rules
    ]
    profiled = sample.select(prevent_pushdown(F.array(*trials)).alias("trials"))
    durations = (
        F.sum(F.col("trials")[i]["ended"] - F.col("trials")[i]["began"])
        for i in range(len(rules))
    )
    outcomes = (
        profiled.groupBy(F.col("trials.fails"))
        .agg(F.count("*"), F.array(*durations))
        .collect()
    )

    n_sampled = max(sum(count for _, count, _ in outcomes), 1)
    costs = [
        max(sum(elapsed_ns[i] for _, _, elapsed_ns in outcomes) / n_sampled, 1.0)
        for i in range(len(rules))
    ]
    return order_rules(
        rules, costs, {tuple(fails): count for fails, count, _ in outcomes}
    )


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[Step]:
    """Greedily order rules by rejections per unit cost on the remaining documents, breaking ties by lowest cost.

    ``outcomes`` maps each tuple of per-rule failure flags to its document count.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejected = {
            i: sum(count for fails, count in outcomes.items() if fails[i])
            for i in remaining
        }
        *_, best = min((-rejected[i] / costs[i], costs[i], i) for i in remaining)
        steps.append(
            Step(
                rules[best],
                costs[best],
                rejected[best] / max(sum(outcomes.values()), 1),
            )
        )
        remaining.remove(best)
        outcomes = {
            fails: count for fails, count in outcomes.items() if not fails[best]
        }
    return steps


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add ``kept``, ``failed_rule`` (the first failing rule, or null) and a column for each measure in ``report``.

    Existing columns with those names are replaced. A null text is treated as empty, so it fails as too short. Each full
    text is evaluated independently, so duplicate rows get the same result, and empty input gives empty output.
    """
    steps = plan(documents, rules, report, sample_size)
    for rule, nanoseconds, rejection_rate in steps:
        logger.info(
            "%s takes %.0f ns and rejects %.1f%%",
            rule.name,
            nanoseconds,
            100 * rejection_rate,
        )
    first_failure = F.coalesce(
        *(F.when(step.rule.fails(report), step.rule.name) for step in steps)
    )
    evaluated = _with_measures(documents, report).withColumn(
        "failed_rule", prevent_pushdown(first_failure)
    )
    return evaluated.withColumn("kept", F.col("failed_rule").isNull())


def _compute_measure(measure: Measure) -> Column:
    return measure(text_or_empty()).cast("bigint")


def _with_measures(documents: DataFrame, report: Sequence[Measure]) -> DataFrame:
    return documents.withColumns(
        {measure.__name__: _compute_measure(measure) for measure in report}
    )
