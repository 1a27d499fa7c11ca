"""Tests for suffix-array decontamination against a brute-force reference implementation."""

import hashlib
import re
from itertools import takewhile
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtally.llm import suffix_array
from tagtally.llm.benchmark_blocks import Block
from tagtally.llm.decontamination import decontaminate, find_overlap, search_shard
from tagtally.llm.queries import contamination_report, read_table
from tagtally.llm.suffix_array import BREAK, SuffixArray
from tests.llm.support import collect_sorted_by_id, documents, generate_prose, table
from tests.support import get_executed_plan


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    words = split_words(text)
    hit_positions = set()
    longest_matches = []
    for item_id, item in ((item_id, split_words(item)) for item_id, item in set(items)):
        matches = []
        for start in range(len(words)):
            for item_start in range(len(item)):
                pairs = zip(words[start:], item[item_start:])
                length = len(list(takewhile(lambda pair: pair[0] == pair[1], pairs)))
                if length >= min(window, len(item)):
                    hit_positions.update(range(start, start + length))
                    matches.append((str(item_id), start, item_start, length))
        longest_matches += sorted(matches, key=lambda match: -match[3])[:1]
    return len(words), len(hit_positions), sorted(longest_matches)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([BREAK, 1, 1, 1, 1, 2, 2, 3])))
def test_suffixes_are_sorted_up_to_next_separator(words):
    index = SuffixArray(np.array([*words, BREAK]))
    suffixes = [list(takewhile(bool, words[start:])) for start in index.order]
    assert suffixes == sorted(suffixes)
    assert sorted(index.order) == [i for i, word in enumerate(words) if word != BREAK]


@pytest.mark.parametrize("at_once", [1, 7, 10_000])
def test_match_boundaries_are_paired_across_chunks(monkeypatch, at_once):
    monkeypatch.setattr(suffix_array, "_MATCHES_AT_ONCE", at_once)
    rng = Random(at_once)
    for _ in range(100):
        items = [" ".join(rng.choices("aab", k=rng.randint(0, 12))) for _ in range(3)]
        texts = [
            " ".join(rng.choices("aaabbc", k=rng.randint(0, 25))) for _ in range(2)
        ]
        block = Block.of(
            pa.table({"item_id": ["0", "1", "2"], "text": items}), window=4
        )
        overlaps = search_shard(pa.array(texts), [block], block.lengths, window=4)
        for text, overlap in zip(texts, overlaps.to_pylist()):
            matches = sorted(tuple(match.values()) for match in overlap["matches"])
            assert (
                matches == reference_overlap(text, list(enumerate(items)), window=4)[2]
            )


def test_long_repetitive_item_avoids_pairwise_comparison():
    item = "x " + "la di " * 50_000 + "y"
    text = "di " + "la di " * 100_000 + "y"
    block = Block.of(pa.table({"item_id": ["song"], "text": [item]}), window=10)
    (overlap,) = search_shard(pa.array([text]), [block], block.lengths, window=10)
    assert overlap["matches"].as_py() == [
        {"item_id": "song", "start": 100_001, "item_start": 1, "length": 100_001}
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_overlap_matches_reference_with_single_or_multiple_blocks(spark, block_bytes):
    rng = Random(1)

    def make_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "A-", "b, ", "b\n", "é ", "É "], k=n_words))

    texts = [
        None,
        "",
        "?!",
        "z 9",
        "z",
        "9",
        *(make_text(rng.randint(1, 40)) for _ in range(80)),
    ]
    items = [(n, make_text(rng.randint(4, 14))) for n in range(8)]
    items += [
        items[0],
        (8, "Z_9"),
        (9, None),
        (10, "..."),
        (11, "a " * 9),
        (11, "b " * 6),
    ]
    docs = documents(spark, texts)
    benchmark = table(spark, "item_id long, text string", items)
    expected = [
        (i, *reference_overlap(text, items, window=5)) for i, text in enumerate(texts)
    ]
    duplicated_df = docs.union(docs).coalesce(2)
    assert collect_sorted_by_id(
        find_overlap(duplicated_df, benchmark, 5, block_bytes)
    ) == sorted(expected * 2)
    assert collect_sorted_by_id(decontaminate(docs, benchmark, 5, block_bytes)) == [
        (i, texts[i]) for i, _, n_hit, _ in expected if not n_hit
    ]


def test_report_finds_matches_at_end_of_long_texts(spark, tmp_path):
    rng = Random(2)
    first, second, null_id_text = (generate_prose(rng, 30) for _ in range(3))
    nine_words, ten_words = (" ".join(first.split()[5:end]) for end in (14, 15))
    texts = [
        f"{'la di ' * 400_000}{second} {first.upper()}",
        f"x {nine_words} x",
        f"x {ten_words}",
        null_id_text,
    ]
    items = [(9, first), (10, second), (None, null_id_text)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id long, text string", items).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    report = contamination_report(spark, str(tmp_path))
    both_ids_hash, empty_hash, single_id_hash = (
        hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b"", b"9")
    )
    assert collect_sorted_by_id(report) == [
        (0, 800_060, 60, 2, both_ids_hash, True, 30),
        (1, 11, 0, 0, empty_hash, False, 0),
        (2, 11, 10, 1, single_id_hash, True, 10),
        (3, 30, 30, 0, empty_hash, True, 30),
    ]
    assert "Exchange" not in get_executed_plan(report)


def test_empty_benchmark_removes_no_documents(spark):
    benchmark = table(spark, "item_id long, text string", [])
    assert decontaminate(documents(spark, ["some text", None]), benchmark).count() == 2


def test_multiple_blocks_scan_corpus_once_without_materializing_it(
    spark, sample_dir, written_plans
):
    docs, benchmark = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    plan = get_executed_plan(decontaminate(docs, benchmark, block_bytes=5000))
    assert plan.count("documents.parquet") == plan.count("ArrowEvalPython") == 1
    assert "documents.parquet" not in "".join(written_plans)
