"""Tests for SimHash clustering, checked against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tagtally.llm import simhash
from tagtally.llm.columns import WORD
from tagtally.llm.covering import (
    COARSE_CODE,
    FINE_CODE,
    MEDIUM_CODE,
    find_close_pairs,
    select_code,
)
from tagtally.llm.queries import near_duplicate_report
from tagtally.llm.simhash import drop_near_duplicates
from tagtally.sources.files import materialize
from tests.llm.support import collect_sorted_by_id, documents, generate_prose, table
from tests.support import get_executed_plan


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(WORD.encode(), (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int]) -> list[int]:
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(labels)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("code", [COARSE_CODE, MEDIUM_CODE, FINE_CODE])
def test_probed_codewords_include_primary_codeword_of_every_neighbor(code):
    bits = [0, *(np.int64(1) << np.arange(64))]
    flip_masks = np.array([0, *(a ^ b for a, b in combinations(bits, 2))])
    code_mask = (1 << code.fields * code.length) - 1
    for value in [0, -1, *np.random.default_rng(1).integers(-(2**63), 2**63, 30)]:
        _, probed_codewords = code.within(np.array([value]), code.radius + 2)
        primary_codewords = code.homes(value ^ flip_masks)
        assert (
            np.bitwise_count((primary_codewords ^ value ^ flip_masks) & code_mask).max()
            <= code.radius
        )
        assert (
            np.bitwise_count((probed_codewords ^ value) & code_mask).max()
            <= code.radius + 2
        )
        assert set(primary_codewords) <= set(probed_codewords) and len(
            set(probed_codewords)
        ) == len(probed_codewords)


def test_selects_finer_code_for_larger_corpus():
    assert [select_code(10**power) for power in (8, 11, 13)] == [
        COARSE_CODE,
        MEDIUM_CODE,
        FINE_CODE,
    ]


@pytest.mark.parametrize(
    ("threshold", "most_at_home", "code"),
    [
        (2, 1000, None),
        (2, 3, None),
        (3, 20, None),
        (2, 5, MEDIUM_CODE),
        (2, 1000, FINE_CODE),
    ],
)
def test_finds_each_close_pair_once_regardless_of_bucket_skew(
    spark, threshold, most_at_home, code
):
    rng = Random(2)
    centers = [0, *(rng.getrandbits(64) for _ in range(5))]
    unsigned = {
        center ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 3)))
        for center in rng.choices(centers, [8, 4, 2, 1, 1, 1], k=400)
    }
    values = sorted(value - (value >> 63 << 64) for value in unsigned)
    values_df = materialize(table(spark, "value long", [(value,) for value in values]))
    assert sorted(
        find_close_pairs(values_df, threshold, most_at_home, code).collect()
    ) == [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= threshold
    ]


def test_clusters_near_duplicates_transitively(shuffling_spark, tmp_path, monkeypatch):
    rng = Random(3)
    words = generate_prose(rng, 500).split()
    revisions = []
    for _ in range(40):
        words[rng.randrange(500)] = "changed"
        revisions.append(" ".join(words))
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one",
        "Één two",
        "één two",
        "A\tb  C",
        "a b c",
        "a b c d",
    ]
    texts = [
        *revisions,
        *edge_cases,
        *[generate_prose(rng, 50)] * 30,
        *(generate_prose(rng, 40) for _ in range(20)),
    ]
    texts.append(generate_prose(rng, 100_000))
    rng.shuffle(texts)
    documents(shuffling_spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_components(fingerprints)
    distances = [
        (fingerprint ^ fingerprints[c]).bit_count()
        for fingerprint, c in zip(fingerprints, components)
    ]
    assert max(distances) > 2
    assert collect_sorted_by_id(
        near_duplicate_report(shuffling_spark, str(tmp_path))
    ) == [
        (i, f"{fingerprints[i]:016x}", component)
        for i, component in enumerate(components)
    ]
    monkeypatch.setattr(simhash, "LINKS_AT_ONCE", 5)
    deduplicated = drop_near_duplicates(
        shuffling_spark.read.parquet(f"{tmp_path}/documents.parquet")
    )
    assert collect_sorted_by_id(deduplicated) == [
        (i, texts[i]) for i in sorted(set(components))
    ]


def test_dropping_few_duplicates_does_not_shuffle_documents(spark):
    deduplicated = drop_near_duplicates(
        materialize(documents(spark, ["a b c", "A b c", "d e f"]))
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(deduplicated)
    assert collect_sorted_by_id(deduplicated) == [(0, "a b c"), (2, "d e f")]
