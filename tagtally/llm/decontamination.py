"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array once per shard. The
benchmark is streamed block by block. Items are prefiltered by their window hashes, and every suffix
of the remaining candidates is looked up by binary search. The corpus is read once and never
shuffled, regardless of the benchmark size.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match must
span at least ``window`` words, or the entire item if the item is shorter.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, sort_array

from tagtally.llm.batches import offsets_to_group_ids, map_texts
from tagtally.llm.benchmark_blocks import Block, StoredBlocks, Words
from tagtally.llm.columns import covered_length
from tagtally.llm.suffix_array import BREAK, END, SuffixArray

WINDOW = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

_NO_MATCHES = np.zeros((5, 0), np.int64)
_OVERLAP_SCHEMA = """
    n_words long,
    hits array<struct<start: long, end: long>>,
    matches array<struct<item_id: string, start: long, item_start: long, length: long>>
"""


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match) and
    ``matches``. For each matching item, ``matches`` holds its id as a string and the ``start`` in
    the document, ``item_start`` and ``length`` of the longest match. Lengths and zero-based offsets
    are in words. Ties are broken by the earliest position in the document, then in the item.

    Texts are searched in full regardless of length, and null texts have no words. Items with a null
    id still match, and duplicate items count once. Each row of ``docs`` produces one output row,
    including duplicates and rows with a null id. Other columns are ignored. An empty benchmark
    matches nothing, and an empty corpus produces no rows.
    """
    overlap_col = _build_overlap_column(benchmark, window, block_bytes)
    overlaps = docs.select("doc_id", overlap_col.alias("found")).select(
        "doc_id", "found.*"
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        covered_length(col("hits")).alias("n_hit"),
        sort_array("matches").alias("matches"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_overlap`` finds no match, preserving all columns."""
    return docs.filter(
        size(_build_overlap_column(benchmark, window, block_bytes).matches) == 0
    )


def _build_overlap_column(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Column:
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = StoredBlocks.write(benchmark, window, block_bytes)
    return map_texts(
        "text",
        partial(_search_stored_blocks, blocks, window),
        _OVERLAP_SCHEMA,
        SHARD_BYTES,
    )


def _search_stored_blocks(
    blocks: StoredBlocks, window: int, texts: pa.Array
) -> pa.Array:
    return search_shard(texts, blocks.read(), blocks.lengths, window)


def search_shard(
    texts: pa.Array, blocks: Iterable[Block], window_lengths: list[int], window: int
) -> pa.Array:
    """Compute each text's overlap with the items in ``blocks``, hashed at ``window_lengths``."""
    shard = _Shard(Words.of(texts))
    hashes = np.sort(
        np.concatenate(
            [np.zeros(0, np.uint64), *shard.words.window_hashes(window_lengths)]
        )
    )
    hashes = np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
    longest_matches = [_NO_MATCHES]
    item_ids = [pa.array([], pa.string())]
    for block in blocks:
        if len(items := block.candidates(hashes)):
            match_batches = shard.matches(
                Words.of(items["text"].combine_chunks()), window
            )
            longest_matches.append(
                _longest_per_pair(np.hstack([_NO_MATCHES, *match_batches]))
            )
            item_ids += (
                items["item_id"].take(longest_matches[-1][1]).cast(pa.string()).chunks
            )

    doc_indices, _, *location = np.hstack(longest_matches)
    order = np.argsort(doc_indices, kind="stable")
    matches = pa.StructArray.from_arrays(
        [pa.concat_arrays(item_ids), *location],
        ["item_id", "start", "item_start", "length"],
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(shard.words.bounds),
            _merge_hit_spans(shard.reach, shard.bounds),
            _group_by_document(matches.take(order), doc_indices[order], len(texts)),
        ],
        ["n_words", "hits", "matches"],
    )


class _Shard:
    """A suffix array over a batch of training texts.

    ``reach`` holds the largest end offset found so far for matches starting at each word.
    """

    def __init__(self, words: Words):
        self.words = words
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.index = SuffixArray(np.insert(words.numbers + 1, words.bounds[1:], BREAK))
        self.reach = np.zeros(self.bounds[-1], np.int64)

    def matches(self, items: Words, window: int) -> Iterator[np.ndarray]:
        """Yield batches of matches against ``items`` in the ``_longest_per_pair`` input format."""
        vocabulary = self.words.vocabulary
        # Out-of-vocabulary words get a token id that no word in the shard uses.
        vocab_indices = (
            pc.index_in(vocabulary, items.vocabulary).fill_null(-1).to_numpy()
        )
        token_ids = np.full(len(items.vocabulary), len(vocabulary) + 1, np.int32)
        token_ids[vocab_indices[vocab_indices >= 0]] = (
            np.flatnonzero(vocab_indices >= 0) + 1
        )
        query_tokens = np.insert(token_ids[items.numbers], items.bounds[1:], END)
        item_bounds = items.bounds + np.arange(len(items.bounds))
        item_by_position = offsets_to_group_ids(item_bounds)
        min_lengths = np.minimum(np.diff(items.bounds), window)[item_by_position]
        for suffixes, starts, lengths in self.index.matches(query_tokens, min_lengths):
            np.maximum.at(self.reach, starts, starts + lengths)
            doc_indices = np.searchsorted(self.bounds, starts, "right") - 1
            item_indices = item_by_position[suffixes]
            location = [
                starts - self.bounds[doc_indices],
                suffixes - item_bounds[item_indices],
                lengths,
            ]
            yield _longest_per_pair(np.stack([doc_indices, item_indices, *location]))


def _longest_per_pair(matches: np.ndarray) -> np.ndarray:
    """Return the longest match for each (document, item) pair, sorted by pair.

    Each column of ``matches`` is (document, item, start, item start, length).
    """
    doc_indices, item_indices, starts, item_starts, lengths = matches
    matches = matches[
        :, np.lexsort([item_starts, starts, -lengths, item_indices, doc_indices])
    ]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]


def _merge_hit_spans(match_ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Merge matches into contiguous spans per document, given the largest match end per word."""
    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    doc_indices = np.searchsorted(bounds, starts, "right") - 1
    offsets = bounds[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    return _group_by_document(spans, doc_indices, len(bounds) - 1)


def _group_by_document(
    values: pa.Array, doc_indices: np.ndarray, n_docs: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(n_docs + 1)), values
    )
