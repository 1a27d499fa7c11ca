"""Tests for token counts and token files, checked against ``tokenizers`` run on whole texts."""

import json
import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tagtally.llm.queries import token_count_report, token_file_report
from tagtally.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tagtally.llm.token_files import TokenEncoder, read_tokens, write_tokens
from tagtally.llm.tokenizing import DEFAULT_TOKENIZER, TokenizerFile
from tests.llm.support import collect_sorted_by_id, documents, generate_prose, table

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2009",
        "\u3000",
        "\u1680",
    ),
    *(
        "the",
        "Ünï",
        "é",
        "ß",
        "×",
        "÷",
        "ж",
        "ω",
        "鮭",
        "🐟",
        "12",
        ".",
        ",",
        "...",
        "[",
        "@",
        "`",
    ),
    *("'", "'s", "'ll", "<|endoftext|>", "<|endoftext", "|>"),
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
)


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def coders(request):
    tokenizer_file = TokenizerFile(
        json.loads(Path(get_tokenizer_path(request.param)).read_bytes())
    )
    return (
        tokenizer_file.tokenizer,
        TokenCounter(tokenizer_file),
        TokenEncoder(tokenizer_file, end_id=0),
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_chunked_tokenization_matches_whole_text_tokenization(coders, texts):
    tokenizer, counter, encoder = coders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert counter(pa.array(texts)).field("n_tokens").to_pylist() == list(
        map(len, expected)
    )
    ids, offsets = encoder(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*x, 0] for x in expected
    ]


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(f"{tmp_path}/tiny.json")
    assert find_single_token_strings(tokenizer) == {"a", "b", "c", "bc", "ab"}
    counts = count_tokens(
        documents(spark, ["ab abc bc"]), f"file://{tmp_path}/tiny.json"
    )
    assert counts.collect() == [(0, 9, 4)]


def test_token_reports_match_reference_on_sample_data(spark, sample_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        )
    ]
    expected = reference_token_ids(texts)
    assert [
        row[1:] for row in collect_sorted_by_id(token_count_report(spark, sample_dir))
    ] == [
        (len(text.encode()), len(ids), len(ids) > 1024)
        for text, ids in zip(texts, expected)
    ]
    start_offsets = accumulate((len(ids) + 1 for ids in expected), initial=0)
    assert [
        row[1:] for row in collect_sorted_by_id(token_file_report(spark, sample_dir))
    ] == [
        (start, len(ids) + 1, zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 0)))
        for start, ids in zip(start_offsets, expected)
    ]


def test_token_files_can_be_memory_mapped_without_spark(spark, tmp_path):
    rng = Random(1)
    texts = [
        None,
        "",
        generate_prose(rng, 200_000),
        *(generate_prose(rng, 30) for _ in range(40)),
    ]
    doc_ids = [None, -(2**63), *range(40), 2**63 - 1]
    docs = table(spark, "doc_id long, text string", list(zip(doc_ids, texts))[::-1])
    output_dir = tmp_path / "with blank"
    manifest = write_tokens(docs, str(output_dir), end_id=70_000, shards=4)
    assert json.loads((output_dir / "manifest.json").read_text()) == manifest
    assert manifest["dtype"] == "<u4" and len(manifest["shards"]) == 4

    sequences, start_offsets = [], []
    for shard in manifest["shards"]:
        tokens = np.memmap(output_dir / f"{shard['name']}.bin", manifest["dtype"], "r")
        offsets = np.memmap(output_dir / f"{shard['name']}.idx", "<u8", "r").tolist()
        sequences += [
            tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        start_offsets += [shard["base"] + offset for offset in offsets[:-1]]
    assert sequences == [[*encoded, 70_000] for encoded in reference_token_ids(texts)]
    assert [*start_offsets, manifest["n_tokens"]] == list(
        accumulate(map(len, sequences), initial=0)
    )
    actual = collect_sorted_by_id(read_tokens(spark, str(output_dir)))
    assert actual == list(zip(doc_ids, start_offsets, map(len, sequences), sequences))
    assert [
        row.n_tokens + 1 for row in collect_sorted_by_id(count_tokens(docs))
    ] == list(map(len, sequences))


def test_keep_order_preserves_row_order_with_null_ids(spark, tmp_path):
    doc_id_expr = "if(id % 7 = 3, NULL, -(id % 5)) AS doc_id"
    docs = spark.range(25_000, numPartitions=2).selectExpr(
        doc_id_expr, "string(id) AS text"
    )
    assert len(write_tokens(docs, str(tmp_path), keep_order=True)["shards"]) == 2
    doc_ids, texts = zip(*docs.collect())
    tokens_df = (
        read_tokens(spark, str(tmp_path)).sort("start").select("doc_id", "token_ids")
    )
    assert tokens_df.collect() == list(
        zip(doc_ids, ([*encoded, 0] for encoded in reference_token_ids(texts)))
    )
    with pytest.raises(ValueError, match="one shard per partition"):
        write_tokens(docs, f"{tmp_path}/other", shards=3, keep_order=True)


def test_reads_and_validates_only_shards_listed_in_manifest(spark, tmp_path):
    docs = documents(spark, ["one two", "three"])
    # Simulate a partial shard left behind by a lost executor.
    (tmp_path / "shard-000000-99999999.bin").write_bytes(b"half")
    (shard,) = write_tokens(docs, str(tmp_path))["shards"]
    assert [
        row.n_tokens for row in collect_sorted_by_id(read_tokens(spark, str(tmp_path)))
    ] == [3, 2]
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path))
    os.truncate(tmp_path / f"{shard['name']}.bin", 4)
    with pytest.raises(Exception, match="sizes that the manifest gives"):
        read_tokens(spark, str(tmp_path)).collect()
