"""A support vector machine for sentences, using Nystroem features (Williams and Seeger 2001).

The sentence kernel is a sum over words, so a sentence's margin is a sum of per-word scores, and
scoring a corpus takes about one kernel evaluation per distinct word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagtally.llm.toxicity.kernel import LandmarkIndex
from tagtally.llm.toxicity.sentences import Sentences

_COST = 3.0
_SENTENCE_BATCH_SIZE = 256


class SentenceSvm(NamedTuple):
    """A fitted SVM. A sentence is toxic if its margin (bias plus word scores) is positive."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float

    def word_values(self, words: pa.Array) -> np.ndarray:
        # Quantize to multiples of 2**-12 so sums are exact and scores don't depend on batching.
        return np.round(self.landmarks.expand(words, self.coefficients) * 4096) / 4096


def fit_svm(
    sentences: Sentences, labels: np.ndarray, landmarks: LandmarkIndex
) -> SentenceSvm:
    whitening = landmarks.whitening().astype(np.float32)
    features = np.ones((len(labels), whitening.shape[1] + 1), np.float32)
    batch_ids = np.arange(len(labels)) // _SENTENCE_BATCH_SIZE
    for batch_id in range(batch_ids[-1] + 1):
        batch = sentences.only(batch_ids == batch_id)
        membership = np.zeros((len(batch.text_of), len(batch.words)), np.float32)
        membership[batch.sentence_of, batch.word_of] = 1
        kernel_sums = membership @ landmarks.kernel(batch.words).astype(np.float32)
        features[batch_ids == batch_id, :-1] = kernel_sums @ whitening
    weights = _fit_squared_hinge_svm(
        features, np.where(labels, 1, -1).astype(np.float32)
    )
    return SentenceSvm(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _fit_squared_hinge_svm(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve the primal with Newton's method (Chapelle 2007). The last feature is the bias."""
    penalty = np.diag(np.append(np.ones(features.shape[1] - 1), 1e-3) / _COST)
    is_support = np.ones(len(targets), bool)
    for _ in range(20):
        support = features[is_support]
        weights = np.linalg.solve(
            support.T @ support + penalty, support.T @ targets[is_support]
        )
        was_support = is_support
        is_support = targets * (features @ weights.astype(np.float32)) < 1
        if np.array_equal(was_support, is_support):
            break
    return weights
