"""Document quality filter: threshold rules compiled into one projection of built-in functions."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tagtally.llm.columns import (
    WORD,
    covered_length,
    let,
    named_struct,
    text_or_empty,
    words,
)

SYMBOL = "[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE = r"[.…](?<=\.\.\.|…)\s*$"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pour que qui sur un une
    al con del el es las los no para por se su una y
    """.split())

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(dict.fromkeys(count for pair in RATIOS.values() for count in pair))


class QualityRule(NamedTuple):
    """Inclusive bounds on a count or ratio, applied to texts with at least ``from_words`` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# Based on Rae et al., "Scaling Language Models" (2021), appendix A.1.1. A short text can lack stop
# words or contain a few symbols by chance, so those rules require a minimum word count.
RULES = (
    QualityRule("n_words", least=10),
    QualityRule("mean_word_length", least=2.5, most=12),
    QualityRule("symbol_ratio", most=0.1, from_words=20),
    QualityRule("symbol_ratio", most=0.3),
    QualityRule("capital_ratio", most=0.4),
    QualityRule("stop_word_ratio", least=0.04, from_words=50),
    QualityRule("repeat_word_ratio", most=0.2),
    QualityRule("dup_line_ratio", most=0.3),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all ``COUNTS`` and ``RATIOS``, the ``failed`` metrics and a ``kept`` flag.

    Each row is evaluated independently on its full text, including duplicates and rows with a null
    id. Null text is treated as empty. A ratio with a zero denominator is null and fails no rule.
    Thresholds are inclusive. Other columns are ignored, and empty input returns no rows.
    """
    verdict = quality_verdict(col("text"), rules, stop_words)
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def keep_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that pass ``assess_quality``, preserving all columns."""
    return docs.filter(quality_verdict(col("text"), rules, stop_words).kept)


def quality_verdict(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct with the text's quality metrics and rule results."""
    if unknown := {rule.measure for rule in rules} - {*COUNTS, *RATIOS}:
        raise ValueError(f"unknown measures: {sorted(unknown)}")

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNTS}
        for name, (numerator, denominator) in RATIOS.items():
            metrics[name] = try_divide(counts[numerator], counts[denominator])
        violations = (
            when(_violates_rule(rule, metrics), rule.measure) for rule in rules
        )
        failed = array_distinct(array_compact(array(*violations).cast("array<string>")))
        return named_struct(**metrics, failed=failed, kept=size(failed) == 0)

    return let(_compute_counts(text_or_empty(text), stop_words), evaluate_rules)


def _violates_rule(rule: QualityRule, metrics: dict[str, Column]) -> Column:
    value = metrics[rule.measure]
    violations = [value < rule.least] if rule.least is not None else []
    violations += [value > rule.most] if rule.most is not None else []
    return (metrics["n_words"] >= rule.from_words) & reduce(
        operator.or_, violations, lit(False)
    )


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    lowered = [stop_word.lower() for stop_word in stop_words]

    def is_stop_word(word: Column) -> Column:
        # Lowercasing is slow and never shortens a word, so short-circuit on length first.
        return (length(word) <= max(map(len, lowered), default=0)) & lower(word).isin(
            lowered
        )

    def build_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(concat_ws("", parts.words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(F.filter(parts.words, is_stop_word)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_bullet_lines": size(
                F.filter(parts.lines, lambda x: x.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(parts.lines, lambda x: x.rlike(ELLIPSIS_LINE))
            ),
        }
        return named_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(named_struct(words=words(text), lines=lines), build_counts)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    A hash prefilter eliminates most windows. Only the remaining candidates are compared as strings.
    """

    def build_window(start: Column) -> Column:
        return named_struct(
            text=concat_ws(" ", *_window_at(all_words, start)), start=start
        )

    windows = transform(_find_duplicate_hash_starts(all_words), build_window)
    duplicates = _filter_duplicates(windows, lambda window: window.text)
    return covered_length(
        transform(
            duplicates,
            lambda x: named_struct(start=x.start, end=x.start + REPEAT_WINDOW),
        )
    )


def _find_duplicate_hash_starts(all_words: Column) -> Column:
    def hash_windows(hashes: Column) -> Column:
        def pack_entry(_: Column, start: Column) -> Column:
            # A long (hash in the high bits, start in the low bits) sorts much faster than a struct.
            return shiftleft(xxhash64(*_window_at(hashes, start)), 32).bitwiseOR(start)

        return transform(hashes, pack_entry)

    entries = let(transform(all_words, lambda word: F.hash(word)), hash_windows)
    duplicates = _filter_duplicates(entries, lambda entry: shiftright(entry, 32))
    return transform(duplicates, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"))


def _window_at(values: Column, start: Column) -> list[Column]:
    """Return the window beginning at ``start``, padded with nulls past the end of the array.

    Truncated trailing windows all differ in length, so they never match each other.
    """
    # Avoid ``slice``, which copies the whole array on every call.
    return [get(values, start + k if k else start) for k in range(REPEAT_WINDOW)]


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort by that key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
