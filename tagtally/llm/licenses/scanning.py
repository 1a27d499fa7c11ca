"""Scanning texts for license statements, in one projection of built-in functions.

A text is reduced to its words, and those are looked up among the rules' keywords. Only the rules
whose keyword is there are tried, so most texts meet few patterns or none, however many rules there
are. Nothing is shuffled, and the rules travel as one constant of the plan.

Matches overlap all the time: "Lesser General Public License, version 2.1" also holds the names of
three other licenses. A match is *suppressed* if one of a higher priority overlaps it, or one of the
same priority contains it. Of two with the same priority and extent, the earlier rule wins.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from tagtally.llm.columns import let, named_struct, prefix_scan, terms
from tagtally.llm.licenses.signatures import SIGNATURES, Signature

# The terms that rule out training a commercial model without asking the owner.
RESTRICTIVE_TERMS = ("noncommercial", "no-derivatives", "restricted", "proprietary")

_RULES_TYPE = """map<string, array<struct<
    rule: int, label: string, terms: string, priority: int, confidence: double, pattern: string
>>>"""


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``matches``, ``licenses`` and ``score``.

    ``matches`` has, in order of ``start``, every match of every rule: the number of its ``rule``,
    its ``label``, ``terms`` and ``confidence``, its ``start`` and exclusive ``end`` in words from
    0, and whether it is ``suppressed``. ``licenses`` are the sorted labels of those that are not,
    and ``score`` is their highest confidence, or 0.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z in lower case.
    Whole texts of any length are scanned, and null or empty ones have no words and no matches. Each
    row gives one row, also if it is repeated or has a null id. Other columns are ignored, and an
    empty table gives no rows.
    """
    scanned = docs.select("doc_id", inline(array(_scan("text", signatures))))
    standing = _filter_active_matches(scanned.matches)
    return scanned.select(
        "*",
        sort_array(array_distinct(standing.label)).alias("licenses"),
        coalesce(array_max(standing.confidence), lit(0.0)).alias("score"),
    )


def drop_restricted(
    docs: DataFrame,
    barred_terms: Collection[str] = RESTRICTIVE_TERMS,
    least_confidence: float = 0.5,
    signatures: Sequence[Signature] = SIGNATURES,
) -> DataFrame:
    """The rows, with all their columns, that state no license with such terms that confidently."""

    def is_barred(match: Column) -> Column:
        return match.terms.isin(*barred_terms) & (match.confidence >= least_confidence)

    return docs.filter(
        ~exists(_filter_active_matches(_scan("text", signatures).matches), is_barred)
    )


def license_inventory(
    docs: DataFrame,
    by: str = "source",
    least_confidence: float = 0.5,
    signatures: Sequence[Signature] = SIGNATURES,
) -> DataFrame:
    """Per ``group`` of the column ``by``, how many documents and words state each license.

    Returns ``license``, its ``terms``, ``n_documents`` and ``n_words``. A document counts once for
    each license that it states that confidently, or else under null, as null and empty texts do.
    Null is a group, repeated rows all count, and an empty table gives no rows. Only each task's
    sums are shuffled, so a group may have any share of the rows.
    """

    def stated(matches: Column) -> Column:
        sure = F.filter(
            _filter_active_matches(matches),
            lambda match: match.confidence >= least_confidence,
        )
        named = transform(
            sure, lambda match: named_struct(license=match.label, terms=match.terms)
        )
        return array_distinct(named)

    return (
        docs.select(col(by).alias("group"), inline(array(_scan("text", signatures))))
        .select("group", "n_words", inline_outer(stated(col("matches"))))
        .groupBy("group", "license", "terms")
        .agg(expr("count(*) AS n_documents"), expr("sum(n_words) AS n_words"))
    )


def _filter_active_matches(matches: Column) -> Column:
    return F.filter(matches, lambda match: ~match.suppressed & match.label.isNotNull())


def _scan(text: str, signatures: Sequence[Signature]) -> Column:
    by_keyword = defaultdict(list)
    for number, rule in enumerate(signatures):
        for keyword in rule.keywords:
            # Every word follows a space, so a match takes that space along.
            entry = rule._asdict() | {
                "rule": number,
                "pattern": f" (?:{rule.pattern})(?= )",
            }
            by_keyword[keyword].append(entry)
    rules = from_json(lit(json.dumps(by_keyword)), _RULES_TYPE)

    def search(words: Column, gated: Column) -> Column:
        found = let(
            concat(lit(" "), array_join(words, " "), lit(" ")),
            lambda spaced: flatten(
                transform(gated, lambda rule: _find_rule_matches(spaced, rule))
            ),
        )
        return when(size(gated) > 0, let(found, _resolve_overlaps)).otherwise(array())

    def scan(words: Column) -> Column:
        present = array_intersect(words, map_keys(rules))
        gated = array_distinct(
            flatten(transform(present, lambda keyword: rules[keyword]))
        )
        matches = let(gated, lambda tried: search(words, tried))
        return named_struct(n_words=size(words).cast("long"), matches=matches)

    return let(terms(text), scan)


def _find_rule_matches(spaced: Column, rule: Column) -> Column:
    """The matches of one rule. The text is cut at their ends, and the pieces are measured."""
    pieces = split(regexp_replace(spaced, rule.pattern, lit("\n$0\n")), "\n")

    def words_in(piece: Column) -> Column:
        return (octet_length(piece) - octet_length(replace(piece, lit(" ")))).cast(
            "long"
        )

    def spans(bounds: Column) -> Column:
        return zip_with(
            F.filter(bounds, lambda _, place: place % 2 == 0),
            F.filter(bounds, lambda _, place: place % 2 == 1),
            lambda start, end: named_struct(
                start=start, brevity=start - end, end=end, source=rule
            ),
        )

    ended = let(pieces, lambda cut: F.slice(cut, 1, size(cut) - 1))
    return let(
        prefix_scan(transform(ended, words_in), lambda before, own: before + own), spans
    )


def _resolve_overlaps(found: Column) -> Column:
    """All matches, each with whether it is ``suppressed``.

    Each priority takes a sweep from either side over the sorted matches, so no two are compared,
    and a text of nothing but notices is no harder than its length.
    """

    def of_priority(priority: Column) -> Column:
        rivals = sort_array(
            F.filter(found, lambda match: match.source.priority >= priority)
        )
        judged = let(rivals, lambda ordered: _sweep_at_priority(ordered, priority))
        return F.filter(judged, lambda match: match.priority == priority)

    priorities = array_distinct(found.source.priority)
    return sort_array(flatten(transform(priorities, of_priority)))


def _sweep_at_priority(rivals: Column, priority: Column) -> Column:
    """Judge as of this priority some matches that are sorted by start, longest first, then rule."""

    def stronger(bound: str) -> Column:
        return transform(
            rivals, lambda it: when(it.source.priority > priority, it[bound])
        )

    def judge(seen: Column, match: Column, place: Column) -> Column:
        is_contained = get(seen.reach, place - 1) >= match.end
        is_overlapped = (seen.left[place] > match.start) | (
            seen.right[place] < match.end
        )
        shown = ("rule", "label", "terms", "priority", "confidence")
        return named_struct(
            start=match.start,
            end=match.end,
            **{name: match.source[name] for name in shown},
            suppressed=(is_contained | is_overlapped).eqNullSafe(True),
        )

    sweeps = named_struct(
        reach=prefix_scan(rivals.end, greatest),
        left=prefix_scan(stronger("end"), greatest),
        right=reverse(prefix_scan(reverse(stronger("start")), least)),
    )
    return let(sweeps, lambda seen: transform(rivals, lambda it, i: judge(seen, it, i)))
