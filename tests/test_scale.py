"""Test skew handling and query plan properties that matter at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tagtally.catalog import JOBS
from tagtally.operators import adjustments, joins
from tagtally.operators.ledgers import match_cells
from tagtally.operators.results import stratum_totals
from tagtally.sources.files import materialize
from tagtally.sources.tables import Tables
from tests.support import STAMP, collect_multiset, get_executed_plan

FISH_REPORTS = (
    "recovery_counts_wide",
    "mark_class_counts",
    "snout_count_diff",
    "stale_scopes",
    "count_reconciliation",
    "tag_loss_rates",
    "pooling_effect",
    "late_entry_revisions",
)


@pytest.fixture(scope="module")
def skewed(shuffling_spark):
    """Return a skewed child DataFrame (one third hot key, one third null keys) and its parent."""
    child_df = shuffling_spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id AS payload"
    )
    parent_df = shuffling_spark.range(0, 30_000, 2).selectExpr(
        "id AS key", "-id AS label"
    )
    return materialize(child_df), materialize(parent_df)


def get_max_task_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def fixed_partitions(shuffling_spark):
    shuffling_spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    shuffling_spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    child_df, parent_df = skewed
    salted_df = joins.join_parent(child_df, parent_df, "key", how)
    assert "_salt" in get_executed_plan(salted_df)
    assert salted_df.sort("payload").collect() == (
        child_df.join(parent_df, "key", how).sort("payload").collect()
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_salting_distributes_hot_and_null_keys(skewed):
    child_df, parent_df = skewed
    assert get_max_task_fraction(child_df.join(parent_df, "key", "left")) > 0.33
    assert (
        get_max_task_fraction(joins.join_parent(child_df, parent_df, "key", "left"))
        < 0.22
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_salting_distributes_duplicate_rows(shuffling_spark, skewed):
    duplicates_df = shuffling_spark.range(30_000, numPartitions=40).selectExpr(
        "bigint(id < 0) AS key"
    )
    assert (
        get_max_task_fraction(joins.join_parent(duplicates_df, skewed[1], "key")) < 0.33
    )


def test_hot_keys_are_detected_from_sampled_files(skewed, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_FILES", 20)
    keys_df = (
        materialize(skewed[0].repartition(80)).filter("payload >= 0").select("key")
    )
    sample_df, sample_fraction = joins._sample_files(keys_df)
    assert sample_fraction == 0.25 and sample_df.count() < keys_df.count() * 0.6
    for source_df in (keys_df, keys_df.union(keys_df)):
        assert "_salt" in get_executed_plan(
            joins.join_parent(source_df, skewed[1], "key")
        )


def test_lookup_table_is_broadcast_only_below_size_threshold(skewed, monkeypatch):
    assert "Broadcast" in get_executed_plan(joins.join_code_list(*skewed, "key"))
    monkeypatch.setattr(joins, "CODE_LIST_BYTES", 100)
    assert "Broadcast" not in get_executed_plan(joins.join_code_list(*skewed, "key"))


@pytest.mark.parametrize("name", FISH_REPORTS)
def test_recovery_fish_is_scanned_once_with_column_pruning_and_partial_aggregation(
    shuffling_spark, sample_dir, name
):
    shuffling_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan_lines = get_executed_plan(JOBS[name](shuffling_spark, sample_dir)).splitlines()
    (scan_index,) = [
        index
        for index, line in enumerate(plan_lines)
        if "recovery_fish.parquet" in line
    ]
    assert "comment_txt" not in plan_lines[scan_index]
    shuffle_index = max(
        i for i in range(scan_index) if "Exchange hashpartitioning" in plan_lines[i]
    )
    assert re.search(
        r"HashAggregate\(keys=\[expansion_id.*partial_", plan_lines[shuffle_index + 1]
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if job.__module__.endswith(("stages", "checks"))
    ],
)
def test_views_avoid_cross_joins_windows_and_python_udfs(
    shuffling_spark, empty_dir, name
):
    plan = get_executed_plan(JOBS[name](shuffling_spark, empty_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Window|EvalPython", plan)


@pytest.mark.usefixtures("fixed_partitions")
def test_formula_codegen_stays_below_jit_method_size_limit(shuffling_spark, unruly_dir):
    tables = Tables(shuffling_spark, unruly_dir)
    totals_df = materialize(stratum_totals(tables.strata, tables["expansion_result"]))
    for df in (
        adjustments.merge_adjustments(
            adjustments.POOL, tables["pooled_adjustment"], totals_df, STAMP
        ),
        JOBS["adjustment_changes"](shuffling_spark, unruly_dir),
        JOBS["factor_changes"](shuffling_spark, unruly_dir),
    ):
        explain = shuffling_spark._jvm.PythonSQLUtils.explainString
        codegen_output = explain(df._jdf.queryExecution(), "codegen")
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000
        )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("result_sync", ["expansion_result", "recovery_fish"]),
        ("checked_mark_sync", ["checked_tag", "checked_mark", "recovery_fish"]),
        ("stratum_adjustment_sync", ["expansion_adjustment", "expansion_result"]),
        ("pooled_adjustment_sync", ["pooled_adjustment", "expansion_result"]),
    ],
)
def test_merge_scans_tables_and_computes_adjustments_once(
    shuffling_spark, unruly_dir, written_plans, job, tables
):
    JOBS[job](shuffling_spark, unruly_dir)
    plans = "".join(written_plans)
    assert [plans.count(f"{unruly_dir}/{name}.parquet") for name in tables] == [
        1
    ] * len(tables)
    assert sum(" div " in line for line in plans.splitlines()) == ("adjustment" in job)
    mark_plans = [
        plan for plan in written_plans if f"{unruly_dir}/checked_mark.parquet" in plan
    ]
    assert all(plan.count("Exchange") == 1 for plan in mark_plans)


@pytest.mark.usefixtures("fixed_partitions")
def test_match_cells_distributes_hot_key_and_flags_existing_cells(shuffling_spark):
    code_expr = (
        "CASE WHEN id = 0 THEN 2 WHEN id % 2 = 0 THEN 1 ELSE 100 + id END AS code"
    )
    stored_df = materialize(
        shuffling_spark.range(20_000).selectExpr("'hot' AS key", code_expr, "id")
    )
    targets_df = shuffling_spark.sql(
        "SELECT explode(array('hot', 'new')) AS key, 7 AS value"
    )
    cells_df = match_cells(
        stored_df, targets_df, "key", "code", dict.fromkeys([1, 2, 3], "value")
    )
    assert get_max_task_fraction(cells_df) < 0.22
    assert collect_multiset(cells_df.filter("is_stored"), "target") == {
        (7,): 10_000,
        (None,): 10_000,
    }
    target_flags_df = cells_df.filter("NOT is_stored").select(
        "key", "code", "is_filled", "has_several"
    )
    assert sorted(target_flags_df.collect()) == [
        *(("hot", code, code < 3, True) for code in (1, 2, 3)),
        *(("new", code, False, False) for code in (1, 2, 3)),
    ]


def test_scope_run_year_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(run_year,2018)" in get_executed_plan(
        JOBS["stratum_scope"](spark, sample_dir)
    )


def test_top_tags_are_limited_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(JOBS["top_tag_contributions"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*10, Partial", plan)


@pytest.mark.usefixtures("fixed_partitions")
def test_salting_is_deterministic_after_shuffle_output_loss(shuffling_spark, skewed):
    joined_df = joins.join_parent(*skewed, "key", "left").withColumn(
        "task", spark_partition_id()
    )
    original_rows = sorted(joined_df.collect(), key=lambda row: row.payload)
    assert drop_half_of_shuffle_output(shuffling_spark) > 0
    assert sorted(joined_df.collect(), key=lambda row: row.payload) == original_rows


def drop_half_of_shuffle_output(spark) -> int:
    """Simulate executor loss by unregistering every other map output; return the number removed."""
    statuses = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    status_iter = statuses.values().iterator()
    removed_count = 0
    while status_iter.hasNext():
        shuffle_status = status_iter.next()
        for index, map_status in list(enumerate(shuffle_status.mapStatuses()))[::2]:
            if map_status is not None:
                shuffle_status.removeMapOutput(index, map_status.location())
                removed_count += 1
    return removed_count
