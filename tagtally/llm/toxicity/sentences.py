"""Split texts into sentences of normalized words, reversing simple obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtally.llm.batches import (
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    split_words,
    bytes_to_texts,
    texts_to_bytes,
)

# Maximum letters per word and words per sentence. Longer ones use sliding windows with 50% overlap.
WORD_WINDOW = 40
SENTENCE_WINDOW = 32
# A run of at least this many single letters is treated as spelled-out text. It has no word
# boundaries, so every span with one of these lengths is scored as a separate sentence.
MIN_SPELLED_LENGTH = 4
SPELLED_LENGTHS = range(MIN_SPELLED_LENGTH, 13)

_SENTENCE_TERMINATORS = list(b".!?")
_PUNCTUATION = r"[^\pL\pM\pN]+"


class Sentences(NamedTuple):
    """The sentences in a batch of texts, each represented as a set of words."""

    words: pa.Array
    # Sorted (sentence index, word index) pairs, stored as parallel arrays.
    sentence_of: np.ndarray
    word_of: np.ndarray
    # Index of the source text for each sentence.
    text_of: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values for each sentence."""
        return np.bincount(
            self.sentence_of, word_values[self.word_of], len(self.text_of)
        )

    def only(self, mask: np.ndarray) -> "Sentences":
        """Filter sentences by ``mask`` and reindex the remaining sentences and words."""
        pair_mask = mask[self.sentence_of]
        used_word_ids, word_ids = np.unique(
            self.word_of[pair_mask], return_inverse=True
        )
        sentence_ids = (np.cumsum(mask) - 1)[self.sentence_of[pair_mask]]
        return Sentences(
            self.words.take(used_word_ids), sentence_ids, word_ids, self.text_of[mask]
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at line breaks and at ``.``, ``!`` or ``?`` followed by whitespace.

    Words are lowercased and reduced to letters and digits, so "I.d-i*o.t" becomes "idiot". The
    punctuation-separated parts of a word are also emitted, so "hey---idiot" yields "idiot" too.
    """
    lines = pc.split_pattern(texts, "\n")
    tokens = split_words(lines.values)
    encoded = pc.dictionary_encode(tokens.values)
    token_ids = encoded.indices.to_numpy()
    lowercased = pc.utf8_lower(encoded.dictionary)
    parts = split_words(pc.replace_substring_regex(lowercased, _PUNCTUATION, " "))
    part_bytes, part_offsets = texts_to_bytes(parts.values)
    normalized = bytes_to_texts(part_bytes, part_offsets[parts.bounds])
    is_letter = np.asarray(
        pc.and_(pc.equal(pc.utf8_length(normalized), 1), pc.utf8_is_alpha(normalized))
    )
    is_letter = is_letter[token_ids]

    data, offsets = texts_to_bytes(encoded.dictionary)
    is_sentence_start = np.concatenate(
        [[True], np.isin(data[offsets[1:] - 1], _SENTENCE_TERMINATORS)[token_ids]]
    )
    is_sentence_start[1:-1] &= ~(is_letter[:-1] & is_letter[1:])
    is_sentence_start[tokens.bounds] = True
    sentence_offsets = np.flatnonzero(is_sentence_start)
    _, starts, sizes = _windows(
        sentence_offsets[:-1], np.diff(sentence_offsets), SENTENCE_WINDOW
    )

    variants, variant_offsets = _expand_tokens(normalized, parts.values, parts.bounds)
    window_token_ids = token_ids[concat_ranges(starts, sizes)]
    counts = np.diff(variant_offsets)[window_token_ids]
    sentence_ids = np.repeat(np.repeat(np.arange(len(starts)), sizes), counts)
    variant_ids = concat_ranges(variant_offsets[window_token_ids], counts)

    spelled_starts, spelled = _find_spelled_spans(
        normalized, token_ids, is_letter, is_sentence_start
    )
    spelled_ids = np.arange(len(spelled))
    words = pc.dictionary_encode(pa.concat_arrays([variants, spelled]))
    word_ids = words.indices.to_numpy()[
        np.append(variant_ids, len(variants) + spelled_ids)
    ]
    pairs = np.sort(np.append(sentence_ids, len(starts) + spelled_ids) << 32 | word_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    text_offsets = tokens.bounds[lines.offsets.to_numpy()]
    text_ids = (
        np.searchsorted(text_offsets, np.append(starts, spelled_starts), "right") - 1
    )
    return Sentences(words.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, text_ids)


def _expand_tokens(
    normalized: pa.Array, parts: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Expand tokens into word variants, returning the variants and their per-token offsets."""
    token_ids = offsets_to_group_ids(offsets)
    is_standalone = (np.diff(offsets)[token_ids] > 1) & (
        pc.utf8_length(parts).to_numpy() > 2
    )
    words = pa.concat_arrays([normalized, parts.filter(is_standalone)])
    token_ids = np.append(np.arange(len(normalized)), token_ids[is_standalone])

    lengths = pc.utf8_length(words).to_numpy()
    short_ids, long_ids = (
        np.flatnonzero(x) for x in (lengths <= WORD_WINDOW, lengths > WORD_WINDOW)
    )
    parent_ids, starts, sizes = _windows(
        sizes_to_offsets(lengths[long_ids])[:-1], lengths[long_ids], WORD_WINDOW
    )
    variants = pa.concat_arrays(
        [
            words.take(short_ids),
            _extract_substrings(words.take(long_ids), starts, sizes),
        ]
    )
    token_ids = token_ids[np.append(short_ids, long_ids[parent_ids])]
    order = np.argsort(token_ids, kind="stable")
    return variants.take(order), sizes_to_offsets(
        np.bincount(token_ids, minlength=len(normalized))
    )


def _find_spelled_spans(
    normalized: pa.Array,
    token_ids: np.ndarray,
    is_letter: np.ndarray,
    is_sentence_start: np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Return the starting token position and joined letters of each candidate spelled-out word."""
    letter_positions = np.flatnonzero(is_letter)
    run_starts = np.flatnonzero(
        (np.diff(letter_positions, prepend=-2) > 1)
        | is_sentence_start[letter_positions]
    )
    run_sizes = np.diff(run_starts, append=len(letter_positions))
    starts = [
        concat_ranges(run_starts, np.maximum(run_sizes - length + 1, 0))
        for length in SPELLED_LENGTHS
    ]
    sizes = np.repeat(SPELLED_LENGTHS, list(map(len, starts)))
    starts = np.concatenate(starts)
    return letter_positions[starts], _extract_substrings(
        normalized.take(token_ids[letter_positions]), starts, sizes
    )


def _windows(
    starts: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into windows with 50% overlap. Return each window's range id, start and size."""
    step = width // 2
    counts = np.maximum((sizes - 1) // step, 1)
    range_ids = np.repeat(np.arange(len(starts)), counts)
    offsets = step * concat_ranges(np.zeros_like(counts), counts)
    return (
        range_ids,
        starts[range_ids] + offsets,
        np.minimum(sizes[range_ids] - offsets, width),
    )


def _extract_substrings(
    strings: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract character ranges from the concatenation of ``strings``."""
    data = texts_to_bytes(strings)[0]
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    byte_lengths = byte_offsets[starts + sizes] - byte_offsets[starts]
    return bytes_to_texts(
        data[concat_ranges(byte_offsets[starts], byte_lengths)],
        sizes_to_offsets(byte_lengths),
    )
