"""Text statistics as Spark column expressions. Each takes the full document text, which must not be null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.llm.arrays import let, total
from playlens.llm.corpus import WHITE_SPACE, WORD

REPEAT_WINDOW = 8


def n_words(text: Column) -> Column:
    return F.size(_words(text))


def word_chars(text: Column) -> Column:
    """Count non-whitespace code points."""
    return F.length(F.regexp_replace(text, WHITE_SPACE, ""))


def n_symbols(text: Column) -> Column:
    """Count characters typical of markup and tables."""
    return _count_matching_chars(text, "[#*$%&|<>]+")


def n_letters(text: Column) -> Column:
    """Count Unicode letters and combining marks."""
    return F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))


def n_capitals(text: Column) -> Column:
    return _count_matching_chars(text, r"\p{Lu}+")


def n_dup_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def dup_line_chars(text: Column) -> Column:
    """Count code points in duplicate lines, as defined by :func:`n_dup_lines`."""

    def count_chars(lines: Column) -> Column:
        return F.length(F.array_join(lines, ""))

    return let(
        _non_blank_lines(text),
        lambda lines: count_chars(lines) - count_chars(F.array_distinct(lines)),
    )


def n_stutters(text: Column) -> Column:
    """Count words that repeat the immediately preceding word."""
    return let(
        _words(text),
        lambda words: F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    )


def n_repeat_words(text: Column) -> Column:
    """Count words covered by a repeated 8-gram, including its first occurrence."""

    def count_repeated_words(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

        def get_ngram(start: Column) -> Column:
            return F.slice(words, start, REPEAT_WINDOW)

        def to_ngram_struct(start: Column) -> Column:
            return F.struct(
                F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
            )

        # Fast path: if all hashes are distinct, no n-gram repeats, so most texts skip the sort.
        distinct_hashes = F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
        )
        return (
            F.when(F.size(words) <= REPEAT_WINDOW, 0)
            .when(F.size(distinct_hashes) > F.size(words) - REPEAT_WINDOW, 0)
            .otherwise(
                let(
                    let(
                        F.sort_array(F.transform(starts, to_ngram_struct)),
                        _repeated_starts,
                    ),
                    _count_covered_words,
                )
            )
        )

    return let(_words(text), count_repeated_words)


def _repeated_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["words"].isin(
            F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    return total(
        F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
