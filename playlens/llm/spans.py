"""Find, format and mask text spans using only built-in Spark functions.

A span is a struct with ``kind``, ``start`` and ``end``. Positions are 0-based code point offsets; the end is exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.llm.arrays import let, prefix_scan

# Delimiter used to split out matches. Existing occurrences in the text are replaced with another control character.
_MARK, _STAND_IN = "\x00", "\x01"


class Match(NamedTuple):
    """A regex match. ``before`` and ``after`` hold the context up to the adjacent match or the text boundary."""

    value: Column
    start: Column
    end: Column
    before: Column
    after: Column


def matches(text: Column, pattern: str, map_match: Callable[[Match], Column]) -> Column:
    """Return an array of ``map_match`` applied to each leftmost, non-overlapping match, using a single regex search."""
    sanitized = F.replace(text, F.lit(_MARK), F.lit(_STAND_IN))
    gaps_and_matches = F.split(
        F.regexp_replace(sanitized, pattern, f"{_MARK}$0{_MARK}"), _MARK
    )

    def build_matches(segments: Column, ends: Column) -> Column:
        indices = F.filter(
            F.sequence(F.lit(0), F.size(segments) - 1), lambda i: i % 2 == 1
        )
        return F.transform(
            indices,
            lambda i: map_match(
                Match(
                    segments[i], ends[i - 1], ends[i], segments[i - 1], segments[i + 1]
                )
            ),
        )

    def locate_matches(segments: Column) -> Column:
        lengths = F.transform(segments, lambda segment: F.length(segment))
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: build_matches(segments, ends),
        )

    return let(gaps_and_matches, locate_matches)


def combine_sorted(span_arrays: Sequence[Column]) -> Column:
    """Merge span arrays into one, sorted by start and then by position in ``span_arrays``."""

    def add_sort_key(spans: Column, index: int) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"], F.lit(index).alias("place"), span.alias("span")
            ),
        )

    return F.sort_array(
        F.concat(
            *(add_sort_key(spans, index) for index, spans in enumerate(span_arrays))
        )
    )["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def masked(text: Column, spans: Column, start: str = "start") -> Column:
    """Replace each span in ``text`` with ``[KIND]``. Overlapping spans share one mask.

    ``start`` names the span field holding the offset at which masking begins.
    """

    def rebuild_text(chars: Column, intervals: Column, max_ends: Column) -> Column:
        def slice_text(low: Column, high: Column) -> Column:
            return F.array_join(F.slice(chars, low + 1, high - low), "")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["low"] >= previous_end,
                F.concat(slice_text(previous_end, span["low"]), mask),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(intervals, render_gap_and_mask), ""), suffix
        )

    def apply_masks(intervals: Column) -> Column:
        inputs = F.struct(
            F.split(text, "").alias("characters"),
            prefix_scan(intervals["high"], F.greatest).alias("covered"),
        )
        masked_text = let(
            inputs,
            lambda bound: rebuild_text(
                bound["characters"], intervals, bound["covered"]
            ),
        )
        return F.when(F.size(intervals) > 0, masked_text).otherwise(text)

    def to_interval(span: Column) -> Column:
        return F.struct(
            span[start].alias("low"),
            span["end"].alias("high"),
            span["kind"].alias("kind"),
        )

    return let(F.sort_array(F.transform(spans, to_interval)), apply_masks)
