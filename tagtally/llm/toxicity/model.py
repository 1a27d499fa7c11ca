"""Aggregate sentence-level SVM margins into a toxicity probability for each text.

A text is toxic if its count of toxic sentences or its maximum sentence margin exceeds what is
expected of a clean text of the same length. This keeps a clear insult from being diluted in a long
text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtally.llm.batches import SLICE_BYTES, MemoizedFunction, slice_by_size
from tagtally.llm.calibration import fit_sigmoid, log_odds, sigmoid
from tagtally.llm.toxicity.sentences import Sentences, split_sentences
from tagtally.llm.toxicity.svm import SentenceSvm
from tagtally.llm.toxicity.training import TrainingConfig, train_svm

# Hold out every Nth clean text from SVM training to estimate the false positive rate.
_HOLDOUT_INTERVAL = 6
# Calibration prior: a toxic prediction requires twice the evidence found in clean texts.
_PRIOR = np.array([2.0, 2.0, -1.0, -3.0])
# Fraction of clean texts whose maximum margin may exceed the threshold, and the sigmoid's slope.
_THRESHOLD_EXCEEDANCE_RATE = 0.002
_THRESHOLD_SLOPE = 3.0
# Fraction of clean labels assumed to be correct.
_TRUSTED_QUANTILE = 0.998
# The SVM was fit on the sample's hardest negatives, so unseen texts score higher by this factor.
_UNSEEN_MARGIN_FACTOR = 1.25
# A sentence is clearly toxic at this fraction of the median maximum margin of toxic texts.
_CLEARLY_TOXIC_THRESHOLD = 0.6


@dataclass
class ToxicityModel:
    """Predicts the toxicity probability of each text in an array.

    ``bars`` has two rows: ascending word counts, and the margin threshold at each count.
    The toxic sentence count is increasingly discounted beyond ``longest_seen`` words.
    """

    svm: SentenceSvm
    false_alarm_rate: float
    calibration: np.ndarray
    bars: np.ndarray
    longest_seen: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        sentences = split_sentences(texts)
        margins = (
            sentences.totals(self._word_values(sentences.words).to_numpy())
            + self.svm.bias
        )
        evidence = _aggregate_evidence(sentences, margins, len(texts))
        excess = _compute_excess_evidence(evidence, self.false_alarm_rate)
        text_logits = excess @ self.calibration[:-1] + self.calibration[-1]
        text_logits -= np.log(np.maximum(evidence[:, 2] / self.longest_seen, 1))
        max_margins = _max_margin_per_text(sentences.text_of, margins, len(texts))
        max_margin_logits = _THRESHOLD_SLOPE * (
            max_margins - np.interp(evidence[:, 2], *self.bars)
        )
        return pa.array(sigmoid(np.maximum(text_logits, max_margin_logits)).round(9))

    @cached_property
    def _word_values(self) -> MemoizedFunction:
        return _memoize_word_values(self.svm)


def fit_model(
    texts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
    toxic_share: float | None = None,
    spare: pa.Array = pa.array([], pa.string()),
) -> ToxicityModel:
    """Fit a model on texts with boolean labels. If either class has no words, it flags nothing.

    If the sample over-represents one class, set ``toxic_share`` to the population's toxic rate.
    ``spare`` holds extra clean texts, held out from SVM training to measure it on unseen data.
    """
    is_holdout = ~labels & (np.cumsum(~labels) % _HOLDOUT_INTERVAL == 0)
    svm = train_svm(split_sentences(texts), labels, is_holdout, config)
    if not svm.coefficients.any():
        return ToxicityModel(svm._replace(bias=-1.0), 0.0, _PRIOR, np.zeros((2, 1)), 1)

    texts = pa.concat_arrays([texts, spare])
    labels = np.pad(labels, (0, len(spare)))
    is_holdout = np.pad(is_holdout, (0, len(spare)), constant_values=True)
    margins, text_ids, evidence = map(
        np.concatenate, zip(*_score_in_slices(svm, texts))
    )
    # Add one pseudocount, since a small holdout set can't establish a zero false positive rate.
    false_alarms, _, n_words = evidence[is_holdout].sum(axis=0)
    false_alarm_rate = (false_alarms + 1) / (n_words + 1000)
    calibration = fit_sigmoid(
        _compute_excess_evidence(evidence, false_alarm_rate), labels, _PRIOR
    )
    if toxic_share is not None:
        calibration[-1] += log_odds(toxic_share) - log_odds(labels.mean())
    max_margins = _max_margin_per_text(text_ids, margins, len(texts))
    is_trusted = _select_trusted_negatives(~labels, max_margins)
    toxic_margin = np.median(max_margins[labels])
    n_outliers = np.count_nonzero(~labels & ~is_trusted)
    thresholds = _fit_margin_thresholds(
        margins[is_trusted[text_ids]],
        evidence[~labels, 2].sum(),
        n_outliers,
        toxic_margin,
    )
    return ToxicityModel(
        svm, false_alarm_rate, calibration, thresholds, evidence[:, 2].max()
    )


def _memoize_word_values(svm: SentenceSvm) -> MemoizedFunction:
    return MemoizedFunction(partial(_word_values, svm))


def _word_values(svm: SentenceSvm, words: pa.Array) -> pa.Array:
    return pa.array(svm.word_values(words), pa.float32())


def _score_in_slices(
    svm: SentenceSvm, texts: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sentence margins, their text indices and per-text evidence for each slice of texts."""
    word_values = _memoize_word_values(svm)
    for rows in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        sentences = split_sentences(texts[rows])
        margins = sentences.totals(word_values(sentences.words).to_numpy()) + svm.bias
        evidence = _aggregate_evidence(sentences, margins, rows.stop - rows.start)
        yield margins, rows.start + sentences.text_of, evidence


def _max_margin_per_text(
    text_ids: np.ndarray, margins: np.ndarray, n_texts: int
) -> np.ndarray:
    max_margins = np.full(n_texts, -np.inf)
    np.maximum.at(max_margins, text_ids, margins)
    return max_margins


def _select_trusted_negatives(
    is_clean: np.ndarray, max_margins: np.ndarray
) -> np.ndarray:
    """Return a mask of clean texts, excluding high-margin outliers that may be mislabelled."""
    return is_clean & (
        max_margins
        <= np.quantile(max_margins[is_clean], _TRUSTED_QUANTILE, method="higher")
    )


def _fit_margin_thresholds(
    clean_margins: np.ndarray,
    n_clean_words: float,
    n_outliers: int,
    toxic_margin: float,
) -> np.ndarray:
    """Fit the margin threshold as a function of text length.

    A fraction k * n / W of n-word texts reaches the k-th highest margin among W clean words. The
    ``n_outliers`` excluded texts take the top ranks but set no threshold. Thresholds are never
    below the SVM decision boundary, 0. For lengths beyond what the sample supports, they are
    extrapolated toward the typical ``toxic_margin``.
    """
    top_margins = np.append(np.sort(clean_margins[clean_margins > 0])[::-1], 0.0)
    lengths = (
        _THRESHOLD_EXCEEDANCE_RATE
        * n_clean_words
        / (np.arange(1, len(top_margins) + 1) + n_outliers)
    )
    empirical = np.stack([lengths, _UNSEEN_MARGIN_FACTOR * top_margins])[:, ::-1]
    extrapolated = [
        10 * empirical[0, -1],
        max(empirical[1, -1], _CLEARLY_TOXIC_THRESHOLD * toxic_margin),
    ]
    return np.column_stack([empirical, extrapolated])


def _aggregate_evidence(
    sentences: Sentences, margins: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's soft count of toxic sentences, their total strength, and its word count."""
    count, strength = (
        np.bincount(sentences.text_of, np.clip(margins + 0.5, 0, cap), n_texts)
        for cap in (1, 8)
    )
    n_words = np.bincount(sentences.text_of[sentences.sentence_of], minlength=n_texts)
    return np.column_stack([count, strength, n_words])


def _compute_excess_evidence(
    evidence: np.ndarray, false_alarm_rate: float
) -> np.ndarray:
    """Return log-scale features: evidence relative to an equally long clean text, and text length.

    The length feature saturates so that it doesn't dominate for texts far longer than any sampled.
    """
    observed = evidence[:, :2]
    n_words = evidence[:, 2:]
    excess = (observed + 0.25) / (false_alarm_rate * n_words + 0.25)
    return np.log(np.hstack([excess, (1 + n_words / 100) / (1 + n_words / 3000)]))
