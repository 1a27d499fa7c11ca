"""Tests for the string kernel against a reference, and for the classifier on unseen texts."""

import math
import re
from collections import Counter
from itertools import chain, combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tagtally.llm.queries import toxicity_model, toxicity_report
from tagtally.llm.toxicity.kernel import (
    DECAY,
    SUBSEQUENCE_LENGTHS,
    MAX_SKIPS,
    LandmarkIndex,
)
from tagtally.llm.toxicity.model import fit_model
from tagtally.llm.toxicity.scoring import drop_toxic, fit_toxicity, score_toxicity
from tagtally.llm.toxicity.sentences import split_sentences
from tagtally.llm.toxicity.training import TrainingConfig
from tests.llm.support import collect_sorted_by_id, documents, generate_prose, table

# The labelled sentences in these tests are synthetic.
INSULTS = [
    "nincompoop",
    "blockhead",
    "dunderhead",
    "numbskull",
    "twit",
    "dolt",
    "dunce",
    "idiot",
]


def generate_labelled_sentences(count: int = 300) -> tuple[list[str], list[bool]]:
    rng = Random(1)
    labels = [i % 4 == 0 for i in range(count)]
    sentences = [generate_prose(rng, 9).replace(".", "").split() for _ in labels]
    for sentence, is_toxic in zip(sentences, labels):
        sentence[rng.randrange(9)] = rng.choice(INSULTS) if is_toxic else "neighbour"
    return [" ".join(sentence) for sentence in sentences], labels


@pytest.fixture(scope="module")
def model():
    texts, labels = generate_labelled_sentences()
    return fit_model(pa.array(texts), np.array(labels), TrainingConfig(landmarks=64))


def reference_kernel(first: str, second: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        weights, padded = Counter(), f"^{word}$"
        for indices in chain(
            *(
                combinations(range(len(padded)), length)
                for length in SUBSEQUENCE_LENGTHS
            )
        ):
            if (skipped := indices[-1] - indices[0] + 1 - len(indices)) <= MAX_SKIPS:
                weights["".join(padded[i] for i in indices)] += DECAY**skipped
        return weights

    a = compute_subsequence_weights(first)
    b = compute_subsequence_weights(second)
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return (
        (sum(a[key] * b[key] for key in a) / norm_product) ** 2 if norm_product else 0.0
    )


def test_kernel_matches_reference():
    rng = Random(2)
    words = ["".join(rng.choices("abé鮭", k=rng.randint(0, 9))) for _ in range(40)]
    expected = [
        [reference_kernel(word, landmark) for landmark in words[:15]] for word in words
    ]
    assert LandmarkIndex(pa.array(words[:15])).kernel(pa.array(words)) == pytest.approx(
        np.array(expected)
    )


def test_nystrom_features_reproduce_kernel_on_landmarks():
    landmarks = LandmarkIndex(pa.array([*INSULTS, "blockheads", "blockhead", "a"]))
    kernel = landmarks.kernel(landmarks.words)
    features = kernel @ landmarks.whitening()
    assert features @ features.T == pytest.approx(kernel, abs=1e-6)


def test_splits_sentences_into_normalized_word_sets():
    sentences = split_sentences(
        pa.array(["One, one TWO. T*h-ree\nfour", "", "so f. o. o l"])
    )
    word_sets = [set() for _ in sentences.text_of]
    for sentence_idx, word in zip(
        sentences.sentence_of, sentences.words.take(sentences.word_of).to_pylist()
    ):
        word_sets[sentence_idx].add(word)
    assert word_sets == [
        {"one", "two"},
        {"three", "ree"},
        {"four"},
        {"so", "f", "o", "l"},
        {"fool"},
    ]
    assert sentences.text_of.tolist() == [0, 0, 0, 2, 2]


@pytest.mark.parametrize(
    "insult",
    [
        "BLOCKHEAD!",
        "blockxhead",
        "nincompooop",
        "dundrhead",
        "n.u.m.b-skull",
        "n u m b s k u l l",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    toxic_score, clean_score = model(
        pa.array([f"bane the {insult} koma", "bane the bystander koma"])
    )
    assert clean_score.as_py() < 0.5 <= toxic_score.as_py()


def test_detects_most_short_insults_with_one_inserted_letter(model):
    obfuscated_texts = [
        f"bane the {word[:pos]}{letter}{word[pos:]} koma"
        for word in INSULTS[4:]
        for pos in range(1, len(word))
        for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    assert np.mean(model(pa.array(obfuscated_texts)).to_numpy() >= 0.5) >= 0.9


def test_detects_insults_in_runs_of_punctuation_or_single_letters(model):
    texts = [
        f"{prefix}{'-' * n}idiot{'!' * n}"
        for prefix in ("", "banekoma")
        for n in range(1, 130)
    ]
    texts += [
        " ".join("youareadunce"),
        " ".join("idiot" * 10),
        " ".join("bane" * 50 + "twit"),
    ]
    assert model(pa.array(texts)).to_numpy().min() >= 0.5


def test_scores_match_reference(model):
    landmark_weights = list(
        zip(model.svm.landmarks.words.to_pylist(), model.svm.coefficients)
    )

    def score_word(word: str) -> float:
        return sum(
            weight * reference_kernel(word, landmark)
            for landmark, weight in landmark_weights
        )

    for text in [
        "Bane koma. Lute, the dolt!\nrishape twxit twxit",
        "vosha pente",
        "duce lu. Idi",
    ]:
        sentences = [
            set(re.findall("[a-z]+", part)) for part in re.split("[.!]", text.lower())
        ]
        margins = np.array(
            [model.svm.bias + sum(map(score_word, words)) for words in sentences]
        )
        n_words = sum(map(len, sentences))
        baseline = model.false_alarm_rate * n_words + 0.25
        excess_ratios = [
            (np.clip(margins + 0.5, 0, cap).sum() + 0.25) / baseline for cap in (1, 8)
        ]
        features = [
            *np.log([*excess_ratios, (1 + n_words / 100) / (1 + n_words / 3000)]),
            1,
        ]
        assert n_words <= model.longest_seen
        threshold = np.interp(n_words, *model.bars)
        logit = max(features @ model.calibration, 3 * (max(margins) - threshold))
        assert model(pa.array([text]))[0].as_py() == pytest.approx(
            1 / (1 + math.exp(-logit)), 0.01
        )


def test_extra_clean_texts_reduce_false_positives_without_changing_svm(model):
    rng = Random(4)
    clean_texts = [f"{generate_prose(rng, 200)} the dunces" for _ in range(120)]
    texts, labels = generate_labelled_sentences()
    recalibrated_model = fit_model(
        pa.array(texts),
        np.array(labels),
        TrainingConfig(landmarks=64),
        spare=pa.array(clean_texts[:100]),
    )
    assert np.array_equal(recalibrated_model.svm.coefficients, model.svm.coefficients)
    held_out_texts = pa.array(clean_texts[100:])
    assert (
        recalibrated_model(held_out_texts).to_numpy().max()
        < 0.5
        <= np.median(model(held_out_texts))
    )
    assert recalibrated_model(pa.array(["you blockhead"]))[0].as_py() >= 0.5


def test_detects_toxicity_at_end_of_long_document(spark, model):
    long_text = generate_prose(Random(3), 60_000)
    texts = [
        long_text,
        f"{long_text} you dunce",
        None,
        "",
        "x" * 200_000,
        "you blockhead",
    ]
    docs = documents(spark, texts)
    scores = [row.score for row in collect_sorted_by_id(score_toxicity(docs, model))]
    long_clean, long_toxic, null, empty, long_word, short_toxic = scores
    assert (
        long_clean < 0.5 <= long_toxic
        and null == empty < 0.5
        and long_word < 0.5 <= short_toxic
    )
    assert {row.doc_id for row in drop_toxic(docs, model).collect()} == {0, 2, 3, 4}


def test_training_ignores_held_out_labels_and_limits_sample_size(spark):
    texts, labels = generate_labelled_sentences()
    docs = documents(spark, texts)
    labels_df = table(
        spark, "doc_id long, toxic int", list(enumerate(map(int, labels)))
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1, toxic) AS toxic"
    )
    baseline_model = toxicity_model(docs, labels_df)
    flipped_model = toxicity_model(docs.repartition(3), flipped_df)
    assert baseline_model(pa.array(texts)) == flipped_model(pa.array(texts))
    assert len(fit_toxicity(docs, labels_df, sample_rows=2).svm.landmarks) <= 2 * 2 * 9


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, None), (None, 1), (7, 1), (1, 0), (1, 0)]]
)
def test_drops_nothing_when_training_data_is_missing_a_class(spark, labels):
    docs = documents(spark, ["you blockhead", "good morning"])
    model = fit_toxicity(docs, table(spark, "doc_id long, toxic int", labels))
    assert drop_toxic(docs, model).count() == 2


def test_classifies_held_out_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        toxicity_report(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    confusion = Counter((row.toxic, row.predicted) for row in predictions)
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 0] >= 20 * confusion[0, 1]
    )
    assert confusion[1, 1] > 0
