"""Train the SVM by alternating between fitting and selecting sentence labels and landmarks.

A labelled text has one or more sentences. All sentences in a clean text are clean. Sentence labels
in toxic texts are initialized from word counts and then updated from the previous fit, as in
Andrews et al., "Support Vector Machines for Multiple-Instance Learning" (2002). Each iteration also
mines hard negatives: the clean sentences that the previous fit scored as most toxic.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagtally.llm.batches import sizes_to_offsets, to_python_strings, concat_ranges
from tagtally.llm.toxicity.kernel import (
    LandmarkIndex,
    iter_batch_slices,
    extract_subsequences,
)
from tagtally.llm.toxicity.sentences import Sentences
from tagtally.llm.toxicity.svm import SentenceSvm, fit_svm

# Fraction of landmarks reserved for clean words that resemble toxic ones.
_HARD_NEGATIVE_FRACTION = 0.3
# Fraction of toxic texts allowed to have no toxic sentence, since labels can be wrong.
_LABEL_NOISE_FRACTION = 0.1
# Roughly the number of positions where a character can be inserted in a short word.
_OBFUSCATIONS_PER_OCCURRENCE = 4


class TrainingConfig(NamedTuple):
    """SVM size and limits on the number of training sentences.

    Training runs for ``turns`` iterations. Each uses at most ``most_positives`` toxic sentences and
    ``most_disguises`` obfuscated copies of them, and adds the ``negatives_per_turn`` hardest
    negatives from the previous fit. Increase these together with the sample size.
    """

    landmarks: int = 512
    turns: int = 3
    most_positives: int = 6000
    most_disguises: int = 3000
    negatives_per_turn: int = 1500


def train_svm(
    all_sentences: Sentences,
    labels: np.ndarray,
    is_holdout: np.ndarray,
    config: TrainingConfig,
) -> SentenceSvm:
    """Train on all non-holdout texts. If either class is missing, the SVM always predicts clean."""
    sentences = all_sentences.only(
        _deduplicate_sentences(all_sentences, labels, is_holdout)
    )
    in_toxic_text = labels[sentences.text_of]
    if in_toxic_text.all() or not in_toxic_text.any():
        return SentenceSvm(LandmarkIndex(sentences.words[:0]), np.zeros(0), bias=-1.0)
    # Deduplication can remove a near-duplicate's toxic sentences, so don't require it to have any.
    deduped_counts, original_counts = (
        np.bincount(x.text_of, minlength=len(labels))
        for x in (sentences, all_sentences)
    )
    needs_positive = labels & (2 * deduped_counts > original_counts)

    toxic_counts = np.bincount(sentences.word_of, in_toxic_text[sentences.sentence_of])
    clean_counts = np.bincount(sentences.word_of) - toxic_counts
    word_toxicity = _score_word_toxicity(sentences.words, toxic_counts, clean_counts)
    n_landmarks = config.landmarks
    n_toxic_landmarks = n_landmarks - int(n_landmarks * _HARD_NEGATIVE_FRACTION)
    landmark_ids = _select_landmark_words(
        sentences, in_toxic_text, word_toxicity, n_toxic_landmarks
    )
    word_values = np.zeros(len(word_toxicity))
    margins = _estimate_initial_margins(sentences, in_toxic_text, word_toxicity)

    rng = np.random.default_rng(0)
    negatives = _top_k_mask(
        rng.random(len(in_toxic_text)), ~in_toxic_text, config.negatives_per_turn
    )
    for _ in range(config.turns):
        positives = _select_toxic_sentences(
            sentences.text_of, in_toxic_text, needs_positive, margins
        )
        positives = _top_k_mask(
            rng.random(len(in_toxic_text)), positives, config.most_positives
        )
        negatives |= _top_k_mask(margins, ~in_toxic_text, config.negatives_per_turn)
        train_mask = positives | negatives
        is_toxic_word = (
            word_values[sentences.word_of[train_mask[sentences.sentence_of]]] > 1
        )
        base_examples = (sentences.only(train_mask), positives[train_mask])
        examples = _augment_with_obfuscations(
            *base_examples, is_toxic_word, config.most_disguises, rng
        )
        svm = fit_svm(*examples, LandmarkIndex(sentences.words.take(landmark_ids)))
        word_values = svm.word_values(sentences.words)
        margins = sentences.totals(word_values) + svm.bias

        is_clean_candidate = (clean_counts > toxic_counts) & ~np.isin(
            np.arange(len(word_values)), landmark_ids
        )
        is_hard_negative = _top_k_mask(
            word_values * np.sqrt(clean_counts),
            is_clean_candidate,
            n_landmarks - len(landmark_ids),
        )
        landmark_ids = np.append(landmark_ids, np.flatnonzero(is_hard_negative))
    return svm


def _deduplicate_sentences(
    sentences: Sentences, labels: np.ndarray, is_holdout: np.ndarray
) -> np.ndarray:
    """Return a mask of distinct sentences, preferring clean copies and excluding holdout texts."""
    word_hashes = np.random.default_rng(0).integers(1 << 63, size=len(sentences.words))
    starts = sizes_to_offsets(np.bincount(sentences.sentence_of))[:-1]
    sentence_hashes = np.add.reduceat(word_hashes[sentences.word_of], starts)
    order = np.lexsort(
        [is_holdout[sentences.text_of], labels[sentences.text_of], sentence_hashes]
    )
    is_first = np.zeros(len(sentence_hashes), bool)
    is_first[order[np.unique(sentence_hashes[order], return_index=True)[1]]] = True
    return is_first & ~is_holdout[sentences.text_of]


def _score_word_toxicity(
    words: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word by the toxic-versus-clean log odds of the word and its subsequences."""
    toxic_total = toxic_counts.sum()
    clean_total = clean_counts.sum()

    def log_odds_lower_bound(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        odds = (toxic + 0.1) / toxic_total / ((clean + 0.5) / clean_total)
        return np.log(odds) - 1.5 * np.sqrt(1 / (toxic + 0.1) + 1 / (clean + 1))

    n_buckets = 1_000_003
    bucket_counts = np.zeros((2, n_buckets))
    for batch in iter_batch_slices(words):
        subsequences = extract_subsequences(words[batch])
        for row, word_counts in zip(bucket_counts, (toxic_counts, clean_counts)):
            np.add.at(
                row,
                subsequences.keys % n_buckets,
                word_counts[batch][subsequences.word_of],
            )
    bucket_scores = np.maximum(log_odds_lower_bound(*bucket_counts), 0)
    word_toxicity = log_odds_lower_bound(toxic_counts, clean_counts)
    for batch in iter_batch_slices(words):
        subsequences = extract_subsequences(words[batch])
        contributions = (
            subsequences.weights * bucket_scores[subsequences.keys % n_buckets]
        )
        word_toxicity[batch] += np.bincount(
            subsequences.word_of, contributions, batch.stop - batch.start
        )
    return word_toxicity


def _select_landmark_words(
    sentences: Sentences,
    in_toxic_text: np.ndarray,
    word_toxicity: np.ndarray,
    count: int,
) -> np.ndarray:
    """Select landmarks by rank-weighted voting.

    Each toxic text votes for its highest-scoring words, so rare languages get landmarks too.
    """
    pairs = sentences.text_of[sentences.sentence_of] << 32 | sentences.word_of
    text_ids, word_ids = np.divmod(
        np.unique(pairs[in_toxic_text[sentences.sentence_of]]), 1 << 32
    )
    word_ids = word_ids[np.lexsort([-word_toxicity[word_ids], text_ids])]
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    return np.argsort(-np.bincount(word_ids, 0.6**ranks), kind="stable")[:count]


def _estimate_initial_margins(
    sentences: Sentences, in_toxic_text: np.ndarray, word_toxicity: np.ndarray
) -> np.ndarray:
    """Estimate margins from each sentence's top word score versus the clean 99.9th percentile."""
    max_scores = np.full(len(in_toxic_text), -np.inf)
    np.maximum.at(max_scores, sentences.sentence_of, word_toxicity[sentences.word_of])
    return max_scores - np.quantile(max_scores[~in_toxic_text], 0.999) - 1


def _select_toxic_sentences(
    text_ids: np.ndarray,
    in_toxic_text: np.ndarray,
    needs_positive: np.ndarray,
    margins: np.ndarray,
) -> np.ndarray:
    """Return a mask of the sentences to label as toxic.

    Selects positive-margin sentences in toxic texts, plus the top sentence (the witness) of each
    text in ``needs_positive``. The weakest witnesses are skipped as label noise, unless they are
    the only sentence in their text.
    """
    max_margins = np.full(len(needs_positive), -np.inf)
    np.maximum.at(max_margins, text_ids, margins)
    witness_margins = np.sort(max_margins[needs_positive])
    cutoff = (
        witness_margins[int(_LABEL_NOISE_FRACTION * len(witness_margins))]
        if len(witness_margins)
        else np.inf
    )
    is_only_sentence = np.bincount(text_ids)[text_ids] == 1
    is_witness = (margins == max_margins[text_ids]) & (
        (margins >= cutoff) | is_only_sentence
    )
    return in_toxic_text & (margins > 0) | needs_positive[text_ids] & is_witness


def _augment_with_obfuscations(
    sentences: Sentences,
    labels: np.ndarray,
    is_toxic_word: np.ndarray,
    max_copies: int,
    rng: np.random.Generator,
) -> tuple[Sentences, np.ndarray]:
    """Append copies of toxic sentences, each keeping just one toxic word, with a ``*`` inserted.

    The kernel already treats the obfuscated word as similar to the original. These examples train
    the SVM to classify it as toxic too.
    """
    target_pairs = np.flatnonzero(is_toxic_word & labels[sentences.sentence_of])
    target_pairs = rng.choice(
        target_pairs, min(max_copies, _OBFUSCATIONS_PER_OCCURRENCE * len(target_pairs))
    )
    words = to_python_strings(sentences.words.take(sentences.word_of[target_pairs]))
    positions = (rng.integers(1, max(len(word), 2)) for word in words)
    obfuscated = pa.array(
        [f"{word[:pos]}*{word[pos:]}" for word, pos in zip(words, positions)], "string"
    )

    offsets = sizes_to_offsets(np.bincount(sentences.sentence_of))
    source_ids = sentences.sentence_of[target_pairs]
    sizes = np.diff(offsets)[source_ids]
    pairs = concat_ranges(offsets[source_ids], sizes)
    copy_ids = np.repeat(np.arange(len(source_ids)), sizes)
    is_target = pairs == target_pairs[copy_ids]
    word_ids = np.where(
        is_target, len(sentences.words) + copy_ids, sentences.word_of[pairs]
    )
    keep_mask = is_target | ~is_toxic_word[pairs]
    augmented = Sentences(
        pa.concat_arrays([sentences.words, obfuscated]),
        np.append(sentences.sentence_of, len(labels) + copy_ids[keep_mask]),
        np.append(sentences.word_of, word_ids[keep_mask]),
        np.append(sentences.text_of, sentences.text_of[source_ids]),
    )
    return augmented, np.append(labels, labels[source_ids])


def _top_k_mask(scores: np.ndarray, is_eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores among the eligible entries."""
    eligible_ids = np.flatnonzero(is_eligible)
    mask = np.zeros(len(scores), bool)
    mask[eligible_ids[np.argsort(-scores[eligible_ids], kind="stable")[:k]]] = True
    return mask
