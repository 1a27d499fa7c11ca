"""Tests for source mixing against hand-computed targets, and for splitting tree properties."""

import re
from collections import Counter
from math import comb
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tagtally.llm import mixing
from tagtally.llm.mixing import MixPlan, MixConfig
from tagtally.llm.queries import mix_report, read_table
from tagtally.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.llm.support import collect_sorted_by_id, table
from tests.support import collect_multiset, get_executed_plan

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def corpus(**word_counts: int) -> list[tuple]:
    """Generate documents of 1 to 20 words that add up to each source's word count."""
    rng, rows = Random(1), []
    for source, remaining in word_counts.items():
        while remaining:
            size = min(rng.randint(1, 20), remaining)
            rows.append(
                (len(rows), None if source == "none" else source, "word " * size)
            )
            remaining -= size
    return rows


@pytest.mark.parametrize(
    ("population", "marked", "draws"), [(12, 5, 9), (5000, 900, 2500)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    sizes = (lit(size).cast("long") for size in (population, marked, draws))
    observed = dict(
        spark.range(4000)
        .groupBy(sample_hypergeometric(*sizes, col("id")))
        .count()
        .collect()
    )
    cdf_diff = 0
    for count in range(marked + 1):
        n_combinations = comb(marked, count) * comb(population - marked, draws - count)
        assert n_combinations or count not in observed
        cdf_diff += observed.get(count, 0) / 4000 - n_combinations / comb(
            population, draws
        )
        assert abs(cdf_diff) < 0.03


@pytest.mark.parametrize("shards", [1, 7, 150])
def test_each_block_is_assigned_once_and_shards_are_balanced(spark, shards):
    quotas = [700, 0, 1, 299]
    sources = table(spark, "source_number int, quota long", list(enumerate(quotas)))
    assignments = assign_blocks_to_shards(sources, shards, seed=0)
    assert not re.search("Python|Arrow", get_executed_plan(assignments))
    rows = assignments.collect()
    assert sorted(row[:2] for row in rows) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) == set(range(shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    if shards == 7:
        for shard in range(7):
            blocks = [
                row.block
                for row in rows
                if (row.source_number, row.shard) == (0, shard)
            ]
            assert 80 < len(blocks) < 120 and 280 < sum(blocks) / len(blocks) < 420


def test_mix_meets_capped_targets_with_whole_documents(shuffling_spark):
    # In code-point order the weights are 2, 1, 3, 1. Capping "a" pushes "B" over its own cap.
    rows = corpus(Z=1400, a=20, none=400, B=180) + [(-1, "empty", None)]
    config = MixConfig(
        {"B": 2, "Z": 1, "a": 3, None: 1}, block_words=16, least_shards=5
    )
    mix = MixPlan(table(shuffling_spark, DOCUMENT_SCHEMA, rows), config)
    targets = {"B": 540, "Z": 700, "a": 60, None: 700, "empty": 0}
    assert dict(mix.targets().select("source", "target").collect()) == targets

    mixed_rows = (
        mix.documents("place").withColumn("partition", spark_partition_id()).collect()
    )
    assert [row.place for row in mixed_rows] == sorted(row.place for row in mixed_rows)
    assert {(row.partition, row.place >> 40) for row in mixed_rows} == {
        (n, n) for n in range(5)
    }
    assert (
        sum(a.source != b.source for a, b in zip(mixed_rows, mixed_rows[1:]))
        > len(mixed_rows) / 2
    )
    repeats = Counter(row[:3] for row in mixed_rows)
    usage = {row.doc_id: row for row in mix.usage().collect()}
    for source, target in targets.items():
        source_rows = [row for row in rows if row[1] == source]
        assert all(
            usage[row[0]].taken == repeats[row] * usage[row[0]].size
            for row in source_rows
        )
        assert abs(sum(usage[row[0]].taken for row in source_rows) - target) <= 10
        assert max(repeats[row] for row in source_rows) <= min(
            3, 1 + min(repeats[row] for row in source_rows)
        )


def test_weights_cycle_over_sources_and_mix_is_deterministic_per_seed(spark):
    rows = corpus(b=300, none=300, é=300, Z=300, a=300)

    def compute_usage(rows: list, n_partitions: int, seed: int):
        config = MixConfig((1, 2, 3), share=0.6, least_shards=2, seed=seed)
        return MixPlan(
            table(spark, DOCUMENT_SCHEMA, rows, n_partitions), config
        ).usage()

    baseline = collect_sorted_by_id(compute_usage(rows, 1, seed=0))
    assert {rows[row.doc_id][1]: row.target for row in baseline} == pytest.approx(
        {"Z": 100, "a": 200, "b": 300, "é": 100, None: 200}
    )
    assert collect_sorted_by_id(compute_usage(rows[::-1], 3, seed=0)) == baseline
    assert collect_multiset(compute_usage(rows, 1, seed=1)) != Counter(
        map(tuple, baseline)
    )


def reference_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Allocate all words by weight, redistributing any excess over three times a source's size."""
    capped: set[int] = set()
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in capped]
        scale = (sum(sizes) - sum(3 * sizes[i] for i in capped)) / sum(
            weights[i] for i in uncapped
        )
        if not (over_cap := {i for i in uncapped if scale * weights[i] > 3 * sizes[i]}):
            return [
                min(scale * weight, 3 * size) for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


def assert_targets_met_within_one_document(
    report: list, source_by_doc_id: dict
) -> None:
    sources = sorted(set(source_by_doc_id.values()))
    groups = [
        [row for row in report if source_by_doc_id[row.doc_id] == name]
        for name in sources
    ]
    sizes = [sum(row.size for row in source_rows) for source_rows in groups]
    targets = reference_targets(sizes, [1 + i % 3 for i in range(len(sources))])
    for source_rows, size, target in zip(groups, sizes, targets):
        assert {row.source_size for row in source_rows} == {size}
        assert source_rows[0].target == pytest.approx(target)
        assert all(row.taken <= 3 * row.size for row in source_rows)
        reachable_totals = {target // size * size}
        for row in source_rows:
            reachable_totals |= {total + row.size for total in reachable_totals}
        min_error = min(abs(total - target) for total in reachable_totals)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= min_error + 0.01 * target
        )


def test_smallest_sample_meets_targets(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    source_by_doc_id = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "source").collect()
    )
    assert_targets_met_within_one_document(
        mix_report(spark, data_dir).collect(), source_by_doc_id
    )


def test_many_random_sources_meet_targets_despite_long_texts(spark, tmp_path):
    rng = Random(7)
    sizes = [
        (f"source {i}", 1 + int(rng.lognormvariate(2.5, 1.2)))
        for i in range(150)
        for _ in range(rng.choice([1, 3, 8, 40]))
    ]
    sizes += [("books", 30_000), *[("books", 1)] * 3000]
    rows = [
        (doc_id, source, "w " * size) for doc_id, (source, size) in enumerate(sizes)
    ]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = mix_report(spark, str(tmp_path)).collect()
    assert_targets_met_within_one_document(report, {row[0]: row[1] for row in rows})


def test_duplicate_rows_are_sampled_and_sharded_individually(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_COPIES_AT_ONCE", 64)
    rows = [(-1, "copied", "word " * 10)] * 1000 + corpus(other=2000)
    config = MixConfig(
        {"copied": 1, "other": 1}, share=2 / 3, block_words=50, least_shards=8
    )
    mix = MixPlan(table(spark, DOCUMENT_SCHEMA, rows), config)
    assert collect_multiset(mix.usage().filter("doc_id = -1"), "taken") == {
        (10,): 400,
        (0,): 600,
    }
    sampled_df = mix.documents("place").filter("doc_id = -1")
    per_shard = collect_multiset(
        sampled_df.selectExpr("shiftright(place, 40) AS shard")
    )
    assert (
        per_shard.total() == 400
        and len(per_shard) == 8
        and max(per_shard.values()) <= 85
    )


def test_unknown_source_yields_empty_mix_and_logs_warning(spark, caplog):
    mix = MixPlan(
        table(spark, DOCUMENT_SCHEMA, corpus(web=50)),
        MixConfig({"wbe": 1}, least_shards=1),
    )
    assert mix.documents().isEmpty() and "wbe" in caplog.text


@pytest.mark.parametrize(
    "faulty", [{"weights": ()}, {"weights": {"a": -1}}, {"max_epochs": 0}]
)
def test_invalid_config_is_rejected(faulty):
    with pytest.raises(ValueError):
        MixConfig(**{"weights": (1,)} | faulty)
