"""The gap-weighted subsequence kernel of Lodhi et al. (2002), between words and landmark words.

Two words are similar if they share character subsequences, including start and end markers. Each
occurrence is weighted by ``DECAY`` raised to the number of skipped characters, so "idiiot" stays
close to "idiot". The kernel is the cosine similarity of these weights, squared to suppress the many
weak matches. The kernel of two sentences is the sum over their word pairs.
"""

from collections.abc import Iterator
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtally.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    texts_to_bytes,
)

# Short words have few subsequences of length four, and one inserted letter disrupts most of them.
SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPS = 2
DECAY = 0.6

# Width of the subsequence hash, chosen so that the word index, hash and skip count pack into a
# single sortable integer.
_KEY_BITS = 40
_SKIP_BITS = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARS_PER_BATCH = 6000
# Hash prefix width for the lookup table that locates landmark subsequences and rejects misses.
_PREFIX_BITS = 19


class Subsequences(NamedTuple):
    """The distinct subsequences of each word, with weights L2-normalized per word."""

    word_of: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


def extract_subsequences(words: pa.Array) -> Subsequences:
    padded = pc.binary_join_element_wise("^", words, "$", "")
    text = texts_to_bytes(padded)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.uint64), pc.utf8_length(padded).to_numpy()
    )

    chunks = []
    patterns = (
        combinations(range(1, length + MAX_SKIPS), length - 1)
        for length in SUBSEQUENCE_LENGTHS
    )
    for offsets in chain.from_iterable(patterns):
        count = max(len(code_points) - offsets[-1], 0)
        hashes = code_points[:count] * _HASH_MULTIPLIER
        for offset in offsets:
            hashes = (hashes ^ code_points[offset : offset + count]) * _HASH_MULTIPLIER
        entries = (
            word_ids[:count] << _KEY_BITS | hashes >> (64 - _KEY_BITS)
        ) << _SKIP_BITS
        chunks.append(
            entries[word_ids[:count] == word_ids[offsets[-1] :]]
            | offsets[-1] - len(offsets)
        )
    entries = np.sort(np.hstack(chunks)).view(np.int64)

    pairs = entries >> _SKIP_BITS
    is_first = np.diff(pairs, prepend=-1) != 0
    decays = DECAY ** np.arange(1 << _SKIP_BITS)
    weights = np.bincount(
        np.cumsum(is_first) - 1, decays[entries & (1 << _SKIP_BITS) - 1]
    )
    word_of = pairs[is_first] >> _KEY_BITS
    keys = pairs[is_first] & (1 << _KEY_BITS) - 1
    return Subsequences(
        word_of, keys, weights / np.sqrt(np.bincount(word_of, weights**2))[word_of]
    )


def iter_batch_slices(words: pa.Array) -> Iterator[slice]:
    """Yield slices of words whose subsequences and kernel values fit in the CPU cache."""
    return slice_by_size(pc.binary_length(words).to_numpy() + 2, _CHARS_PER_BATCH)


class LandmarkIndex:
    """An inverted index that compares a word only to landmarks sharing a subsequence with it."""

    def __init__(self, words: pa.Array):
        self.words = words
        subsequences = extract_subsequences(words)
        order = np.argsort(subsequences.keys, kind="stable")
        self._landmark_of = subsequences.word_of[order]
        self._weights = subsequences.weights[order]
        keys, counts = np.unique(subsequences.keys, return_counts=True)
        self._keys = np.append(keys, 1 << _KEY_BITS)
        self._bounds = sizes_to_offsets(counts)
        self._first_slots = np.full(1 << _PREFIX_BITS, -1, np.int32)
        prefixes, first_slots = np.unique(
            keys >> (_KEY_BITS - _PREFIX_BITS), return_index=True
        )
        self._first_slots[prefixes] = first_slots

    def __len__(self) -> int:
        return len(self.words)

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        matches, slots = self._look_up(extract_subsequences(words))
        counts = self._bounds[slots + 1] - self._bounds[slots]
        postings = concat_ranges(self._bounds[slots], counts)
        flat_indices = (
            np.repeat(matches.word_of * len(self), counts) + self._landmark_of[postings]
        )
        products = np.repeat(matches.weights, counts) * self._weights[postings]
        cosines = np.bincount(flat_indices, products, len(words) * len(self))
        return np.square(cosines, out=cosines).reshape(len(words), len(self))

    def expand(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` in batches to bound memory use."""
        values = np.zeros(len(words))
        for batch in iter_batch_slices(words):
            values[batch] = self.kernel(words[batch]) @ coefficients
        return values

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map from kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        is_significant = eigenvalues > 1e-4
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])

    def _look_up(self, subsequences: Subsequences) -> tuple[Subsequences, np.ndarray]:
        """Return the subsequences shared with any landmark, and their indices in the sorted keys."""
        slots = self._first_slots[subsequences.keys >> (_KEY_BITS - _PREFIX_BITS)]
        candidates = np.flatnonzero(slots >= 0)
        slots = slots[candidates]
        keys = subsequences.keys[candidates]
        while (is_less := self._keys[slots] < keys).any():
            slots += is_less
        is_equal = self._keys[slots] == keys
        matched = candidates[is_equal]
        return (
            Subsequences(*(column[matched] for column in subsequences)),
            slots[is_equal],
        )
