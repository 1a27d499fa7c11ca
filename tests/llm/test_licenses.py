"""Tests for license scanning against brute-force rule matching and pairwise overlap resolution."""

import re
from random import Random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tagtally.llm.licenses.scanning import (
    drop_restricted,
    license_inventory,
    scan_licenses,
)
from tagtally.llm.licenses.signatures import SIGNATURES, Signature
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset, get_executed_plan, rows

# License notices with typical wording. The copyright holders are fictional.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "Dual licensed: MIT license or Apache-2.0 license.": ["apache-2.0", "mit"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "See the GNU Lesser General\n * Public License for more details.": ["lgpl"],
    "the GNU Affero General Public License as published by\n# the Free Software Foundation, either"
    " version 3 of the License": ["agpl-3.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Photo: A. Maker, CC BY": ["cc-by"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "Creative Commons Attribution-ShareAlike License": ["cc-by-sa"],
    "Mozilla Public License, v. 2.0.": ["mpl-2.0"],
    "under the 3-clause BSD license": ["bsd-3-clause"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020 Example Ltd. ALL RIGHTS RESERVED. Tous droits réservés.": ["reserved"],
    "This file is not licensed under the GNU General Public License, version 2.": [],
    "ISC License, which is compatible with the GPL v3.": ["isc"],
    "The film is not yet in the public domain.": [],
    "She studied at MIT, runs Apache and has a driving license. Er kommt mit dem Zug.": [],
    "The general public licensed nothing; acc by; all rights, reserved_seats": [
        "reserved"
    ],
}


def reference_matches(text: str | None, signatures: list[Signature]) -> list[tuple]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    normalized = b" ".join([b"", *words, b""]).decode()
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(signatures)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized, re.ASCII)
    ]

    def suppresses(match: tuple, other: tuple) -> bool:
        priority_diff = signatures[match[2]].priority - signatures[other[2]].priority
        if priority_diff:
            return priority_diff > 0 and match[0] < other[1] and other[0] < match[1]
        if match[:2] == other[:2]:
            return match[2] < other[2]
        return match[0] <= other[0] and other[1] <= match[1]

    return sorted(
        (*match, any(suppresses(other, match) for other in matches))
        for match in matches
    )


def assert_matches_reference(spark, texts: list, signatures: list[Signature]) -> None:
    for row, text in zip(
        collect_sorted_by_id(scan_licenses(documents(spark, texts), signatures)), texts
    ):
        actual = [
            (match.start, match.end, match.rule, match.suppressed)
            for match in row.matches
        ]
        assert actual == reference_matches(text, signatures), text


def generate_matching_texts(rule: Signature) -> list[str]:
    """Generate example texts that match the rule's pattern."""
    examples = []
    greedy_pattern = (
        rule.pattern.replace("?+", "?").replace(r"\S", "[a-z]").replace(r"\W", "–")
    )

    @settings(
        max_examples=4,
        derandomize=True,
        database=None,
        deadline=None,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.from_regex(
            re.compile(greedy_pattern.replace(".", " "), re.ASCII), fullmatch=True
        )
    )
    def record_example(text: str) -> None:
        examples.append(text)

    record_example()
    return examples


def test_common_notices_match_only_expected_licenses(spark):
    scanned = collect_sorted_by_id(scan_licenses(documents(spark, list(NOTICES))))
    assert {text: row.licenses for text, row in zip(NOTICES, scanned)} == NOTICES
    assert all(
        0.5 < row.score <= 1 if row.licenses else row.score == 0 for row in scanned
    )


def test_every_rule_can_match_and_keyword_prefilter_drops_no_matches(spark):
    assert len(SIGNATURES) > 400
    texts = ["\n".join(generate_matching_texts(rule)) for rule in SIGNATURES]
    for rule, text in zip(SIGNATURES, texts):
        assert reference_matches(text, [rule]), rule
        assert all(
            set(line.split()) & set(rule.keywords) for line in text.split("\n")
        ), rule
    assert_matches_reference(spark, texts, SIGNATURES)


def test_overlap_resolution_matches_pairwise_reference(spark):
    rng = Random(2)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(30)]
    signatures = [
        Signature(pattern, "permissive", rng.randint(1, 3), 0.5, (pattern[0],), pattern)
        for pattern in patterns
    ]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(150)]
    assert_matches_reference(spark, texts, signatures)


def test_long_texts_are_scanned_without_truncation(spark):
    texts = [
        generate_prose(Random(1), 200_000) + " MIT License",
        "CC BY-SA 4.0\n" * 20_000,
    ]
    trailing, repeated = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert (trailing.n_words, trailing.licenses, trailing.matches[0].start) == (
        200_002,
        ["mit"],
        200_000,
    )
    assert repeated.licenses == ["cc-by-sa-4.0"]
    assert sum(not match.suppressed for match in repeated.matches) == 20_000


@pytest.mark.parametrize("size", [6, 0])
def test_edge_case_rows_are_scanned_and_filtered(spark, size):
    input_rows = [
        *[(1, "MIT License")] * 2,
        (None, "CC BY-NC"),
        (2, None),
        (3, ""),
        (4, "SSPL"),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", input_rows)
    ).limit(size)
    docs = docs.selectExpr("*", "1 AS matches", "2 AS licenses")
    expected = [
        (1, 2, 0.85),
        (1, 2, 0.85),
        (None, 3, 0.6),
        (2, 0, 0.0),
        (3, 0, 0.0),
        (4, 1, 0.3),
    ]
    assert collect_multiset(scan_licenses(docs), "doc_id", "n_words", "score") == rows(
        *expected[:size]
    )
    filtered_df = drop_restricted(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_multiset(filtered_df, "doc_id", "text") == rows(
        *(row for row in input_rows[:size] if row[0])
    )


def test_inventory_counts_each_document_once_per_license(spark):
    licensed = [
        *[("web", "MIT License, MIT License")] * 2,
        ("web", "MIT License or CC BY-NC"),
    ]
    unlicensed = [
        ("web", None),
        ("web", "SSPL"),
        (None, ""),
        (None, "not licensed under the GPL"),
    ]
    docs = with_conflicting_columns(
        table(spark, "source string, text string", licensed + unlicensed)
    )
    docs = docs.selectExpr("*", "1 AS group", "2 AS license", "3 AS matches")
    assert collect_multiset(license_inventory(docs)) == rows(
        ("web", "mit", "permissive", 3, 14),
        ("web", "cc-by-nc", "noncommercial", 1, 6),
        ("web", None, None, 2, 1),
        (None, None, None, 2, 5),
    )
    assert license_inventory(docs.limit(0)).isEmpty()


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_executed_plan(
        scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|EvalPython|from_json", plan)
    assert plan.count("regexp_extract_all") == 1
