"""Tests for quality rules, checked against a pure Python reference implementation."""

import re
from collections import Counter
from random import Random

import pytest

from tagtally.llm.columns import WORD
from tagtally.llm.quality import QualityRule, assess_quality, keep_quality
from tagtally.llm.queries import quality_report, read_table
from tests.llm.support import collect_sorted_by_id, documents, generate_prose
from tests.support import get_executed_plan


def reference_counts(text: str) -> tuple:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "#|",
        "🐟é ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)]
    texts += ["a a a a a", "a a a a a a", "x\n\n \n \nx\nx ", "one two " * 60_000]
    counts = assess_quality(documents(spark, texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert [row[1:] for row in collect_sorted_by_id(counts)] == [
        reference_counts(text) for text in texts
    ]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, about twenty pairs collide on a 32-bit hash.
    unique_words = " ".join(map(str, range(400_000)))
    results = collect_sorted_by_id(
        assess_quality(
            documents(spark, [unique_words, f"{unique_words} 7 8 9 10 11 12"])
        )
    )
    assert [row.n_repeat_words for row in results] == [0, 12]


def test_stop_words_are_case_insensitive_and_only_trailing_ellipses_count(spark):
    docs = documents(
        spark, ["FÜR Für für fürs WHEREVER ..\nso… \t\nso....\nso... so\nso."]
    )
    (row,) = assess_quality(docs, stop_words=["Für", "wherever"]).collect()
    assert (row.n_stop_words, row.n_ellipsis_lines) == (4, 2)
    assert assess_quality(docs, stop_words=[]).first().n_stop_words == 0


def test_low_quality_documents_fail_expected_rules(spark):
    rng = Random(2)
    valid_text = generate_prose(rng, 120)
    lines = [generate_prose(rng, 8).replace("\n", " ") for _ in range(12)]
    expected = {
        valid_text: [],
        None: ["n_words"],
        "too short to keep": ["n_words"],
        valid_text.replace(" ba", " ##| ba").replace(" ne", " <*> ne"): [
            "symbol_ratio"
        ],
        valid_text.upper(): ["capital_ratio"],
        re.sub(r"\b(the|of|and)\b", "", valid_text): ["stop_word_ratio"],
        valid_text + " " + valid_text.replace("\n", " "): ["repeat_word_ratio"],
        "\nhome\n".join(lines): ["dup_line_ratio"],
        "- " + "\n- ".join(lines): ["bullet_line_ratio"],
        "...\n".join(lines): ["ellipsis_line_ratio"],
    }
    docs = documents(spark, list(expected))
    assert [row.failed for row in collect_sorted_by_id(assess_quality(docs))] == list(
        expected.values()
    )
    assert [row.text for row in keep_quality(docs).collect()] == [valid_text]


def test_thresholds_are_inclusive(spark):
    docs = documents(spark, ["a b", "a b c", "a b c d", "a b c d e"])
    assert [
        row[0]
        for row in collect_sorted_by_id(
            keep_quality(docs, [QualityRule("n_words", 3, 4)])
        )
    ] == [1, 2]
    assert (
        keep_quality(docs, [QualityRule("word_chars", most=0, from_words=5)]).count()
        == 3
    )
    assert keep_quality(docs, []).count() == 4
    with pytest.raises(ValueError, match="sparkle"):
        keep_quality(docs, [QualityRule("sparkle", 1)])


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_executed_plan(
        assess_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Generate|Python|Arrow", plan)
    assert "struct<doc_id:bigint,text:string>" in plan


def test_report_matches_reference_for_short_and_repetitive_texts(spark, sample_dir):
    def fails_base_rules(text: str | None) -> bool:
        words = (text or "").encode().split()
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
        return len(words) < 10 or 100 * len(repeated) > 20 * len(words)

    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    report = quality_report(spark, sample_dir).collect()
    failed_ids = {row.doc_id for row in report if row.base_failed}
    assert failed_ids and failed_ids == {
        doc_id for doc_id, text in texts.items() if fails_base_rules(text)
    }
    assert not any(row.kept for row in report if row.base_failed)
