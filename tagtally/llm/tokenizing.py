"""Load tokenizer files and split texts at boundaries that don't affect tokenization."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tagtally.llm.batches import (
    TextParts,
    is_space,
    to_python_strings,
    bytes_to_texts,
    texts_to_bytes,
)
from tagtally.sources.files import Location

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# Matches pieces that the byte-level regex never splits, regardless of Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-ҁ]+$"
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[_UNPRINTABLE] = 0x100 + np.arange(len(_UNPRINTABLE))


class TokenizerFile:
    """A ``tokenizers`` JSON file with truncation, padding and dropout disabled.

    Its contents are serialized to the executors, so only the driver needs access to the file.
    """

    def __init__(self, config: dict):
        config = config | {"truncation": None, "padding": None}
        if "dropout" in config["model"]:
            config["model"] = config["model"] | {"dropout": None}
        self.json = json.dumps(config, ensure_ascii=False)
        self.added_strings = [token["content"] for token in config["added_tokens"]]
        self._may_cut = _splits_at_word_boundaries(config)

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> "TokenizerFile":
        """Load from a local path or URI, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if not path.endswith(".json"):
            raise ValueError(f"{path} is not a JSON file of the tokenizers library")
        if ":/" in path:
            return cls(Location(spark, path).read_json())
        with open(path, "rb") as file:
            return cls(json.load(file))

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "tokenizer"
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.json)

    def pieces(self, texts: pa.Array) -> TextParts:
        """Split texts into pieces whose concatenated tokens equal those of the full text.

        A piece is a word with its leading whitespace, or the period or comma after a word, so most
        pieces repeat and only need to be encoded once. If splitting isn't known to be safe for the
        tokenizer, each text is a single piece.
        """
        data, offsets = texts_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            splits = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
            after_wide_space = (data[splits - 1] >= 0x80) & np.isin(
                data[splits - 2], _WIDE_SPACE_BYTES
            )
            is_boundary[splits[~after_wide_space]] = True
            punctuation = (
                np.flatnonzero((data[2:] == ord(".")) | (data[2:] == ord(","))) + 2
            )
            is_boundary[
                punctuation[
                    _is_latin_letter(data[punctuation - 2], data[punctuation - 1])
                ]
            ] = True
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        return TextParts(
            bytes_to_texts(data, piece_offsets), np.searchsorted(piece_offsets, offsets)
        )

    def with_pre_tokens(self, pieces: pa.Array) -> Iterator[tuple[str, str | None]]:
        """Pair each piece with its single pre-token, or None if it needs full pre-tokenization."""
        data, offsets = texts_to_bytes(pieces)
        byte_level_text = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
        is_plain = (
            np.asarray(pc.match_substring_regex(pieces, _PLAIN_WORD)) & self._may_cut
        )
        pre_tokens = (
            byte_level_text[start:end] if plain else None
            for plain, (start, end) in zip(
                is_plain.tolist(), pairwise(offsets.tolist())
            )
        )
        return zip(to_python_strings(pieces), pre_tokens)


def _is_latin_letter(prev_byte: np.ndarray, last_byte: np.ndarray) -> np.ndarray:
    """Check whether two UTF-8 bytes end in an ASCII letter, or À to ÿ except × and ÷."""
    is_ascii = (last_byte | 0x20 >= ord("a")) & (last_byte | 0x20 <= ord("z"))
    return is_ascii | (prev_byte == 0xC3) & (last_byte | 0x20 != 0xB7)


def _splits_at_word_boundaries(config: dict) -> bool:
    """Check that no token can span a word and the whitespace, period or comma after it.

    This holds for the byte-level regex, unless another step modifies or matches the text first.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"]
            or token["content"].isalpha()
            or any(
                character.isspace() or character in ".,"
                for character in token["content"]
            )
            for token in config["added_tokens"]
        )
    )
