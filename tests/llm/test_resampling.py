"""Tests for importance resampling, checked against a reference that featurizes whole documents."""

import math
import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from random import Random
from zlib import crc32

import pytest
from pyspark.sql.functions import size

from tagtally.llm.resampling import (
    ResampleConfig,
    distinct_segments,
    kl_divergence,
    importance_scores,
    resample,
)
from tests.llm.support import documents, generate_prose, table, with_conflicting_columns
from tests.support import collect_multiset, rows

SCHEMA = "doc_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def features(text: str | None, config: ResampleConfig) -> list[int]:
    words = split_words(text)
    return [
        crc32(b" ".join(words[start : start + length])) % config.buckets
        for length in range(1, config.longest_ngram + 1)
        for start in range(len(words) - length + 1)
    ]


def reference_scores(
    docs: list[tuple], target: list[str | None], config: ResampleConfig
) -> list[tuple]:
    corpus_counts = Counter(
        bucket for _, text in docs for bucket in features(text, config)
    )
    target_counts = Counter(
        bucket for text in target for bucket in features(text, config)
    )
    totals = (
        corpus_counts.total() + config.buckets,
        target_counts.total() + config.buckets,
    )
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log((target_counts[bucket] + 1) * totals[0] / ((n + 1) * totals[1]))
        )
        for bucket, n in corpus_counts.items()
    }
    eligible, ineligible = [], []
    for doc_id, text in docs:
        doc_features = features(text, config)
        weight = sum(map(log_ratios.get, doc_features)) // max(len(doc_features), 1)
        digest = sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()[:8]
        score = weight + math.floor(
            -1000 * math.log(-math.log((int(digest, 16) + 0.5) / 2**32))
        )
        is_eligible = len(split_words(text)) >= config.least_words
        (eligible if is_eligible else ineligible).append(
            (doc_id, len(doc_features), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    sample_size = math.floor(config.share * len(eligible))
    ranked = enumerate(eligible + ineligible, 1)
    return [(*row, rank if rank <= sample_size else None) for rank, row in ranked]


def corpus() -> list[tuple]:
    """Build synthetic documents with shared lines, many of which are shorter than an n-gram."""
    rng = Random(5)
    lines = ["", "--", "Home", "Sign IN\r", "ÉTÉ à 😀x_y 9"]
    lines += [generate_prose(rng, n_words) for n_words in range(1, 12)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(300)]
    texts += [None, "", "\n\n", generate_prose(rng, 30_000), "word\n" * 3000]
    return [
        *enumerate(texts),
        *[(7, texts[7])] * 3,
        (7, texts[8]),
        (None, texts[9]),
        (None, None),
    ]


@pytest.mark.parametrize(("longest", "session"), [(1, "spark"), (4, "shuffling_spark")])
def test_line_and_boundary_features_match_whole_document_features(
    request, longest, session
):
    spark = request.getfixturevalue(session)
    docs = corpus()
    target = [docs[3][1], docs[3][1], None, "sign in\nhome unseen"]
    config = ResampleConfig(
        Fraction(2, 3), longest_ngram=longest, buckets=509, least_words=8, seed=4
    )
    input_df = with_conflicting_columns(table(spark, SCHEMA, docs))
    input_df = input_df.selectExpr("*", "1 AS key", "2 AS rank")
    expected = reference_scores(docs, target, config)
    assert collect_multiset(
        importance_scores(input_df, documents(spark, target), config)
    ) == rows(*expected)
    sampled = {(row[0], row[3]) for row in expected if row[4]}
    assert len({score for _, score in sampled}) < len(
        sampled
    ), "some drawn ids should tie"


def test_repeated_lines_are_featurized_once(spark):
    docs = documents(
        spark, ["a b c\nfooter line", "d\nfooter line", "a b c\nfooter line"]
    )
    segments = distinct_segments(docs, ResampleConfig()).withColumn(
        "n_features", size("buckets")
    )
    lines = [(2, 3, 5), (1, 1, 1), (3, 2, 3)]
    boundaries = [(2, 0, 1), (1, 0, 1)]
    assert collect_multiset(segments, "occurrences", "n_words", "n_features") == rows(
        *lines, *boundaries
    )


def test_resample_preserves_schema_and_favors_documents_similar_to_target(spark):
    rng = Random(1)
    target_text = " ".join(
        rng.choices("prime sum proof lemma ring field".split(), k=400)
    )
    texts = [
        target_text[:200] if i < 20 else generate_prose(rng, 40) for i in range(200)
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    sampled = resample(docs, documents(spark, [target_text] * 500), ResampleConfig())
    assert sampled.dtypes == docs.dtypes
    ids = [row.doc_id for row in sampled.collect()]
    assert len(ids) == 20 and sum(doc_id < 20 for doc_id in ids) >= 15
    target = documents(spark, [target_text] * 500)
    assert kl_divergence(sampled, target) < kl_divergence(docs, target)


def test_kl_divergence_matches_reference_over_all_buckets(spark):
    texts = [text for _, text in corpus()]
    config = ResampleConfig(longest_ngram=3, buckets=509)

    def estimate_distribution(subset: list) -> list[float]:
        counts = Counter(bucket for text in subset for bucket in features(text, config))
        return [(counts[bucket] + 1) / (counts.total() + 509) for bucket in range(509)]

    source_texts = [*texts[:60], None, ""]
    target_texts = texts[60:63]
    expected = sum(
        p * math.log(p / q)
        for p, q in zip(
            estimate_distribution(target_texts), estimate_distribution(source_texts)
        )
    )
    docs = with_conflicting_columns(documents(spark, source_texts))
    target = documents(spark, target_texts)
    assert kl_divergence(docs, target, config) == pytest.approx(expected)
    assert kl_divergence(docs.limit(0), target.limit(0), config) == 0


def test_empty_target_is_uniform_and_empty_corpus_returns_no_rows(spark):
    docs = corpus()[:30]
    input_df = table(spark, SCHEMA, docs)
    assert collect_multiset(importance_scores(input_df, input_df.limit(0))) == rows(
        *reference_scores(docs, [], ResampleConfig())
    )
    assert importance_scores(input_df.limit(0), input_df).count() == 0


@pytest.mark.parametrize(
    "settings", [{"share": 2}, {"longest_ngram": 0}, {"buckets": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        ResampleConfig(**settings)
