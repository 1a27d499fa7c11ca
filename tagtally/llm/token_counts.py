"""Exact token counts, with a fast path for pre-tokens that encode to a single token.

Each vocabulary string is encoded up front to verify that it yields one token. Vocabulary membership
alone is not enough, because the merges may never produce that token. Pre-tokens that match a
verified string count as one token, and only the rest go through the merges.
"""

from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tagtally.llm.batches import MemoizedFunction, sizes_to_offsets, map_texts
from tagtally.llm.tokenizing import TokenizerFile


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, without truncation.

    Counts match the ``tokenizers`` library without added BOS or EOS tokens; a special token's
    string inside a text counts as one token. Null and empty texts count 0. Every input row produces
    one output row, including duplicates and rows with null ids. Other columns are ignored, and
    empty input returns no rows.
    """
    counter = TokenCounter(TokenizerFile.read(docs.sparkSession, tokenizer_path))
    counts = map_texts(
        "text", counter, "n_bytes long, n_tokens long", slice_bytes=4 << 20
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token on their own."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(string for string in vocabulary if len(tokenize(string)) == 1)


class TokenCounter:
    """Counts the bytes and tokens of each text in an array."""

    def __init__(self, tokenizer_file: TokenizerFile):
        self.file = tokenizer_file
        self.whole_tokens = find_single_token_strings(tokenizer_file.tokenizer)

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces = self.file.pieces(texts)
        offsets = sizes_to_offsets(self._piece_counts(pieces.values).to_numpy())[
            pieces.bounds
        ]
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return pa.StructArray.from_arrays(
            [n_bytes, offsets[1:] - offsets[:-1]], ["n_bytes", "n_tokens"]
        )

    @cached_property
    def _piece_counts(self) -> MemoizedFunction:
        return MemoizedFunction(self._count_pieces)

    def _count_pieces(self, pieces: pa.Array) -> pa.Array:
        tokenizer = self.file.tokenizer
        added_tokens = self.file.added_strings
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        tokenize = tokenizer.model.tokenize

        def count_pre_token(pre_token: str) -> int:
            return 1 if pre_token in self.whole_tokens else len(tokenize(pre_token))

        def count_piece(piece: str) -> int:
            normalized = (
                normalizer.normalize_str(piece) if normalizer is not None else piece
            )
            if pre_tokenizer is None or any(
                token in piece or token in normalized for token in added_tokens
            ):
                return len(tokenizer.encode(piece, add_special_tokens=False))
            return sum(
                count_pre_token(part)
                for part, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

        counts = [
            count_pre_token(pre_token) if pre_token else count_piece(piece)
            for piece, pre_token in self.file.with_pre_tokens(pieces)
        ]
        return pa.array(counts, pa.int32())
