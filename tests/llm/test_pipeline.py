"""End-to-end pipeline test on a synthetic corpus with injected data quality issues."""

import json
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tagtally.llm.token_files import MANIFEST_FILE, read_tokens
from tagtally.llm.tokenizing import TokenizerFile
from tagtally.sources.outputs import OutputInUseError
from tests.llm.support import generate_prose, table
from tests.support import collect_multiset, get_file_mtimes

CLEAN = range(90)
TOXIC = range(90, 120)
COPIES = range(120, 160)
LEAKED = range(160, 163)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = Random(1)
    benchmark_text = generate_prose(rng, 25)
    texts = [generate_prose(rng, 80) for _ in CLEAN]
    texts[1] = generate_prose(rng, 40_000)
    texts += [
        f"{generate_prose(rng, 30)} blockhead. {generate_prose(rng, 30)} numbskull"
        for _ in TOXIC
    ]
    texts += [texts[0].upper()] * (len(COPIES) - 1) + [texts[1] + " more"]
    texts += [f"{generate_prose(rng, 50)} {benchmark_text}" for _ in LEAKED]
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            "doc_id long, text string, source string",
            [
                (i, text, "books" if i % 3 == 1 else "web")
                for i, text in enumerate(texts)
            ],
        ),
        "labels": (
            "doc_id long, toxic int",
            [(i, int(i in TOXIC)) for i in range(0, 120, 2)],
        ),
        "benchmark": ("item_id long, text string", [(1, benchmark_text)]),
    }
    for name, (schema, rows) in tables.items():
        table(spark, schema, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_shard_bytes(tokens_dir: Path) -> list[bytes]:
    shards = json.loads((tokens_dir / MANIFEST_FILE).read_text())["shards"]
    filenames = [
        f"{shard['name']}.{ext}" for shard in shards for ext in ("bin", "idx", "ids")
    ]
    return [(tokens_dir / name).read_bytes() for name in filenames]


def test_pipeline_chains_stages_and_resumes_after_failure(
    spark, corpus_dir, sample_dir, tmp_path, monkeypatch
):
    def fail(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(corpus_pipeline, "decontaminate", fail)
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    mtimes_before_resume = get_file_mtimes(tmp_path)
    index = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert mtimes_before_resume.items() <= get_file_mtimes(tmp_path).items()

    non_toxic_df, deduplicated_df, decontaminated_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        *CLEAN,
        *COPIES,
        *LEAKED,
    ]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [*CLEAN, *LEAKED]
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == [*CLEAN]
    assert set(collect_multiset(mixed_df)) <= set(collect_multiset(decontaminated_df))
    assert set(collect_multiset(mixed_df.filter("source = 'web'")).values()) == {3}

    decode = TokenizerFile.read(spark).tokenizer.decode
    token_rows = read_tokens(spark, f"{tmp_path}/tokens").collect()
    texts = Counter((row.doc_id, decode(row.token_ids[:-1])) for row in token_rows)
    assert texts == collect_multiset(mixed_df, "doc_id", "text")
    assert collect_multiset(index, "doc_id", "start") == Counter(
        row[:2] for row in token_rows
    )

    ids_in_file_order = [
        row.doc_id for row in sorted(token_rows, key=lambda row: row.start)
    ]
    shards = sorted((tmp_path / "mixing.parquet").glob("part-*"))
    ids_by_shard = [pq.read_table(shard)["doc_id"].to_pylist() for shard in shards]
    assert ids_in_file_order == [doc_id for shard in ids_by_shard for doc_id in shard]

    # Simulate another cluster that splits and packs the mixed files into different partitions.
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    other_session.conf.set("spark.sql.files.openCostInBytes", "0")
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    reloaded_df = other_session.read.parquet(f"{tmp_path}/mixing.parquet")
    rerun_index = corpus_pipeline.encode_tokens(
        other_session, reloaded_df, corpus_dir, f"{tmp_path}/again"
    )
    assert collect_multiset(rerun_index) == collect_multiset(index)
    assert read_shard_bytes(tmp_path / "again") == read_shard_bytes(tmp_path / "tokens")

    with pytest.raises(OutputInUseError):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
