"""Threshold-based quality rules, compiled into a single projection of built-in Spark functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. Everything is computed
per row in O(n log n) time for n words, so there is no shuffle or key skew.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.llm.expressions import (
    WORD,
    count_matched_chars,
    count_matches,
    let,
    extract_matches,
    safe_divide,
    text_or_empty,
    row_struct,
)

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class Rule:
    """A check that ``count / per``, or ``count`` if ``per`` is unset, is within ``[low, high]``.

    ``count`` and ``per`` name output columns of `apply_rules`. Division by zero gives 0. Documents
    with fewer than ``from_words`` words always pass, as some metrics are unreliable on short texts.
    """

    name: str
    count: str
    per: str | None = None
    low: float = -math.inf
    high: float = math.inf
    from_words: int = 0

    def is_broken(self) -> Column:
        """Return a boolean column that is true when a row's counts violate this rule."""
        value = (
            safe_divide(F.col(self.count), F.col(self.per))
            if self.per
            else F.col(self.count)
        )
        return (F.col("n_words") >= self.from_words) & ~value.between(
            self.low, self.high
        )


BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_passages", "n_repeat_words", "n_words", high=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", low=2, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("capitals", "n_capitals", "word_chars", high=0.6),
    Rule("letterless_words", "n_letter_words", "n_words", low=0.6),
    Rule("stuttering", "n_echo_words", "n_words", high=0.4),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, from_words=50),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.5, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts, ``failed_rules`` and ``kept`` for each row of ``docs``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_letter_words``,
    ``n_stop_words``, ``n_echo_words`` (equal to the previous word), ``n_repeat_words`` (covered by
    a repeated five-word window), ``n_lines`` (containing a word), ``n_dup_lines`` (duplicates of
    an earlier line), ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Null text is treated as empty, with all counts 0. Texts are never truncated. Duplicate rows and
    rows with null IDs are evaluated normally, and extra columns are ignored. Empty input returns
    no rows.
    """
    return _evaluate_rules(docs, F.col("doc_id"), rules, stop_words)


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass `apply_rules`, with all columns unchanged."""
    return (
        _evaluate_rules(docs, row_struct(docs), rules, stop_words)
        .filter("kept")
        .select("row.*")
    )


def _evaluate_rules(
    docs: DataFrame,
    passthrough_col: Column,
    rules: Sequence[Rule],
    stop_words: Collection[str],
) -> DataFrame:
    text = text_or_empty()
    parts = F.struct(
        extract_matches(text, WORD).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counts = let(
        parts,
        lambda part: _compute_counts(text, part["words"], part["lines"], stop_words),
    )
    violations = F.array(*(F.when(rule.is_broken(), rule.name) for rule in rules))
    failed_rules = F.array_compact(violations.cast("array<string>"))
    # The single-row generator stops a downstream filter from recomputing the counts for every rule.
    doc_counts = docs.select(passthrough_col, F.inline(F.array(counts)))
    return doc_counts.withColumns(
        {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matched_chars(text, "[#*$%&|<>]+"),
        "n_capitals": count_matched_chars(text, r"\p{Lu}+"),
        "n_letter_words": count_matches(text, rf"\p{{L}}(?:{WORD})?"),
        "n_stop_words": F.size(
            F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))
        ),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_window_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_window_words(words: Column) -> Column:
    """Count words in repeated windows, comparing window text only if any window hash repeats."""
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_windows - 1)

    def hash_windows(word_hashes: Column) -> Column:
        def hash_window(start: Column) -> Column:
            shifted = (
                F.shiftleft(word_hashes[start + i], i) for i in range(1, REPEAT_WINDOW)
            )
            return reduce(lambda a, b: a.bitwiseXOR(b), shifted, word_hashes[start])

        return F.transform(starts, hash_window)

    def get_window_text(start: Column) -> Column:
        # Spark's slice would copy the whole array for every window.
        return F.concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))

    window_hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    windows = F.transform(starts, get_window_text)
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(window_hashes)) == n_windows, 0)
        .otherwise(let(_duplicate_positions(windows), _count_covered_words))
    )


def _duplicate_positions(values: Column) -> Column:
    """Return the sorted indices of all array elements that occur more than once."""

    def find_duplicate_indices(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = F.get(sorted_entries, i - 1)
            after = F.get(sorted_entries, i + 1)
            return (entry["value"] == before["value"]) | (
                entry["value"] == after["value"]
            )

        return F.filter(sorted_entries, is_duplicate)["place"]

    indexed = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("place"))
    )
    return F.sort_array(let(F.sort_array(indexed), find_duplicate_indices))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlaps once."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)
