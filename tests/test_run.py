"""Test end-to-end run invariants, side effects and query plans."""

import re
from collections import Counter
from dataclasses import replace
from inspect import signature
from pathlib import Path

import pytest

from tagtally.codes import Scope
from tagtally.operators import joins
from tagtally.plans import merges, run
from tagtally.plans.layouts import bucket_by_stratum
from tagtally.plans.run_sql import CHANGE_REPORT, EXPANSION_RUN_RESTART
from tagtally.plans.selection import STALE_SCOPES
from tagtally.plans.stages_sql import SNOUT_COUNT_DIFF
from tagtally.sources.outputs import OutputInUseError, read_mark_history
from tagtally.sources.schemas import UPDATED_COLUMNS
from tagtally.sources.tables import Tables
from tests.support import (
    STAMP,
    assert_same_table,
    collect_multiset,
    get_file_mtimes,
    fish,
    get_executed_plan,
    rows,
    run_sql,
    stratum,
    write_tables,
)


def state(spark, data_dir: str) -> dict[str, Counter]:
    tables = Tables(spark, data_dir)
    return {table: collect_multiset(tables[table]) for table in UPDATED_COLUMNS}


def read_side_outputs(spark, output_dir: str) -> list[Counter]:
    reports = ("findings", "changes", "snout_count_differences", "pool_status")
    history_df = read_mark_history(spark, f"{output_dir}/checked_mark_history")
    return [
        collect_multiset(history_df),
        *(
            collect_multiset(spark.read.parquet(f"{output_dir}/reports/{report}"))
            for report in reports
        ),
    ]


@pytest.fixture(scope="module")
def finished(spark, unruly_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("run"))
    input_mtimes = get_file_mtimes(unruly_dir)
    run.expansion_run(spark, unruly_dir, output_dir, STAMP)
    assert get_file_mtimes(unruly_dir) == input_mtimes
    return output_dir


def test_full_run_matches_sequential_stages(spark, unruly_dir, finished, tmp_path):
    data_dir = unruly_dir
    for stage in (
        merges.result_sync,
        merges.checked_mark_sync,
        merges.pool_sync,
        merges.pooled_adjustment_sync,
        merges.stratum_adjustment_sync,
        merges.result_purge_zero,
        merges.factor_update,
        merges.snout_count_update,
    ):
        stage_kwargs = (
            {"stamp": STAMP} if "stamp" in signature(stage).parameters else {}
        )
        stage(spark, data_dir, f"{tmp_path}/{stage.__name__}", **stage_kwargs)
        data_dir = f"{tmp_path}/{stage.__name__}"
    assert state(spark, data_dir) == state(spark, finished)


def test_run_writes_reports(spark, unruly_dir, finished):
    for report, sql in (
        ("changes", CHANGE_REPORT),
        ("snout_count_differences", SNOUT_COUNT_DIFF),
    ):
        report_df = spark.read.parquet(f"{finished}/reports/{report}")
        assert_same_table(report_df.toArrow(), run_sql(unruly_dir, sql))
    stages = collect_multiset(
        spark.read.parquet(f"{finished}/reports/findings"), "stage"
    )
    expected = {"marks", "pools", "pool_adjustments", "stratum_adjustments", "factors"}
    assert {stage for (stage,) in stages} == expected


def test_pool_stages_and_result_do_not_rescan_source_strata(
    shuffling_spark, unruly_dir, tmp_path, written_plans
):
    result_df = run.expansion_run(shuffling_spark, unruly_dir, str(tmp_path), STAMP)
    strata_path = f"{unruly_dir}/expansion.parquet"
    # One scan each for counts, pool status, links, change report and next state; two for the ledger.
    assert "".join(written_plans).count(strata_path) == 7
    assert strata_path not in get_executed_plan(
        result_df
    ) and "work/expansion_ledger" not in get_executed_plan(result_df)


@pytest.fixture
def sampled_plans(monkeypatch) -> list[str]:
    """Capture the query plan of each join key sampled for skew during a test."""
    plans = []
    original_frequent_values = joins.frequent_values

    def capture_plan(df, value, least_share):
        plans.append(get_executed_plan(df.select(value)))
        return original_frequent_values(df, value, least_share)

    monkeypatch.setattr(joins, "frequent_values", capture_plan)
    return plans


def test_skewed_pool_key_is_sampled_once_and_salted_in_every_pool_join(
    shuffling_spark, tmp_path, sampled_plans, written_plans
):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[
            *(stratum(f"week-{n}", "winter") for n in range(40)),
            *[stratum("twice", "gone", run_year=2019)] * 2,
            stratum(None, "winter", pooled_data_indicator=None),
            stratum("flag-only", pooled_data_indicator=True, run_year=2019),
        ],
        pooled_expansion=[("winter", 1, 1, 7, None, 7)],
    )
    result_df = run.expansion_run(shuffling_spark, data_dir, f"{tmp_path}/out", STAMP)
    pool_plans = [
        plan for plan in sampled_plans if "xxhash64(pooled_expansion_id" in plan
    ]
    assert len(pool_plans) == 1 and "work/linked_strata" in pool_plans[0]
    # One salted join each for the factors, the factor findings and the run result.
    plans = "".join([*written_plans, get_executed_plan(result_df)])
    assert len(re.findall(r"Join \[pooled_expansion_id#\d+, _salt", plans)) == 3
    assert collect_multiset(
        result_df, "expansion_id", "expansion_factor_qty", "pooled_catch_count"
    ) == rows(
        *((f"week-{n}", "5.00", 4000) for n in range(40)),
        *[("twice", None, None)] * 2,
        (None, None, 4000),
        ("flag-only", None, None),
    )


def test_ids_remain_unique_and_non_null(spark, finished):
    tables = Tables(spark, finished)
    for table in UPDATED_COLUMNS.keys() - {"expansion_result"}:
        id_counts = collect_multiset(tables[table], "id")
        assert set(id_counts.values()) == {1} and (None,) not in id_counts


def test_rerun_on_own_output_returns_same_result(spark, sample_dir, tmp_path):
    first_run_df = run.expansion_run(spark, sample_dir, str(tmp_path), STAMP)
    assert collect_multiset(
        run.expansion_run(spark, str(tmp_path))
    ) == collect_multiset(first_run_df)


def test_restarting_completed_run_writes_nothing(spark, unruly_dir, finished):
    output_mtimes = get_file_mtimes(finished)
    run.expansion_run(spark, unruly_dir, finished, STAMP)
    assert get_file_mtimes(finished) == output_mtimes


def test_restart_scans_recovery_fish_and_each_published_table_once(
    shuffling_spark, unruly_dir, tmp_path, written_plans
):
    counts_df = run.expansion_run_restart(
        shuffling_spark, unruly_dir, str(tmp_path), stamp=STAMP
    )
    assert "".join(written_plans).count(f"{unruly_dir}/recovery_fish.parquet") == 1
    published_tables = ("expansion", "expansion_result", "checked_tag", "checked_mark")
    assert [
        get_executed_plan(counts_df).count(f"{tmp_path}/{table}.parquet")
        for table in published_tables
    ] == [1, 1, 1, 1]


@pytest.mark.parametrize("crowd", [None, ("a", 5, 1), ("gone", 1, 1)])
def test_restart_samples_results_only_when_skewed(
    shuffling_spark, tmp_path, sampled_plans, crowd
):
    edge_case_rows = [
        ("a", 1, None),
        ("a", 1, None),
        ("a", None, 2),
        (None, 1, 3),
        ("gone", 2, 4),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[stratum("a"), stratum("empty")],
        recovery_fish=fish("a", 1, 4) + fish("a", 8) + fish("gone") + fish(None),
        expansion_result=edge_case_rows
        + ([crowd] * (joins.LEAST_HOT_ROWS + 1) if crowd else []),
    )
    counts_df = run.expansion_run_restart(
        shuffling_spark, data_dir, f"{tmp_path}/out", stamp=STAMP
    )
    assert "".join(sampled_plans).count("expansion_result.parquet") == bool(crowd)
    assert_same_table(counts_df.toArrow(), run_sql(data_dir, EXPANSION_RUN_RESTART))
    input_df, published_df = (
        Tables(shuffling_spark, path)["expansion_result"].filter(
            "NOT expansion_id <=> 'a'"
        )
        for path in (data_dir, f"{tmp_path}/out")
    )
    assert collect_multiset(published_df) == collect_multiset(input_df)


def test_run_rejects_output_dir_already_in_use(spark, unruly_dir, sample_dir, finished):
    for data_dir, output_dir in ((sample_dir, finished), (unruly_dir, unruly_dir)):
        with pytest.raises(OutputInUseError):
            run.expansion_run(spark, data_dir, output_dir, STAMP)
    with pytest.raises(OutputInUseError):
        run.expansion_run_scoped(spark, unruly_dir, finished, stamp=STAMP)


def test_dry_run_reports_planned_changes_without_writing_tables(
    spark, unruly_dir, tmp_path
):
    for row in run.expansion_dry_run(
        spark, unruly_dir, str(tmp_path), stamp=STAMP
    ).collect():
        planned_actions = collect_multiset(
            spark.read.parquet(f"{tmp_path}/reports/planned_{row.table_name}"), "action"
        )
        expected = {
            ("insert",): row.inserted,
            ("update",): row.updated,
            ("delete",): row.deleted,
        }
        assert planned_actions == Counter(expected)
    assert {path.name for path in Path(tmp_path).glob("[!_.]*")} == {"work", "reports"}


@pytest.fixture(scope="module")
def three_years(tmp_path_factory) -> str:
    """Write three run years, where 2018 and 2019 share a pool and only 2018 has stale counts."""
    stratum_ids = ("a", "partner", "apart")
    return write_tables(
        tmp_path_factory.mktemp("years"),
        expansion=[
            stratum("a", "winter"),
            stratum("partner", "winter", run_year=2019),
            stratum("apart", "other", run_year=2020),
            stratum("retired-code", fishery_id="old-bay"),
        ],
        recovery_fish=fish("a", 1, 4) + fish("partner", 8) + fish("apart"),
        expansion_result=[("partner", 8, 1), ("apart", 1, 1)],
        checked_tag=[
            (f"tag-{stratum_id}", stratum_id, 1) for stratum_id in stratum_ids
        ],
        checked_mark=[
            (f"mark-{stratum_id}", f"tag-{stratum_id}", 1, 9)
            for stratum_id in stratum_ids
        ],
        pooled_expansion=[("winter", 1, 1, 7, None, 7), ("other", 1, 1, 7, None, 7)],
        pooled_adjustment=[("x", "other", 8, "3.000")],
    )


def test_scoped_run_updates_only_selected_strata_and_their_pools(
    spark, three_years, tmp_path
):
    scopes = [Scope(2018, "45", "1")]
    result_df = run.expansion_run_scoped(
        spark, three_years, str(tmp_path), scopes, STAMP
    )
    assert list(collect_multiset(result_df)) == [
        ("a", None, "6.25", 4, 4, 100, "1.250", None, None)
    ]
    before = state(spark, three_years)
    after = state(spark, str(tmp_path))
    for table in UPDATED_COLUMNS:
        for changed_row in (before[table] - after[table]) + (
            after[table] - before[table]
        ):
            assert {"a", "tag-a", "winter"} & set(
                changed_row
            ) and "partner" not in changed_row
    findings_df = spark.read.parquet(f"{tmp_path}/reports/findings")
    assert list(collect_multiset(findings_df, "reason", "subject_id")) == [
        ("partial_pool", "winter")
    ]


def test_unknown_scope_codes_leave_tables_unchanged(spark, three_years, tmp_path):
    scopes = [Scope(2018, "045", "1")]
    result_df = run.expansion_run_scoped(
        spark, three_years, str(tmp_path), scopes, STAMP
    )
    assert result_df.isEmpty()
    assert state(spark, str(tmp_path)) == state(spark, three_years)


def test_stale_scope_run_includes_scopes_linked_by_pool(spark, three_years):
    result_df = run.expansion_run_stale(spark, three_years)
    assert set(collect_multiset(result_df, "expansion_id", "pooled_catch_count")) == {
        ("a", 200),
        ("partner", 200),
    }


@pytest.fixture(scope="module")
def mostly_stale(tmp_path_factory) -> str:
    """Write three strata, two of which are stale.

    Invalid child rows reference both the up-to-date stratum and a nonexistent one.
    """
    stratum_ids = ("a", "b", "settled", "gone")
    return write_tables(
        tmp_path_factory.mktemp("stale"),
        expansion=[
            stratum("a", "winter"),
            stratum("b"),
            stratum("settled", run_year=2020, snout_count=9),
        ],
        recovery_fish=fish("a", 1, 4)
        + fish("b")
        + fish("b", 8)
        + fish("settled")
        + fish("gone"),
        expansion_result=[("b", 1, 5), ("settled", 1, 1), ("gone", 1, 7)],
        checked_tag=[
            (f"tag-{stratum_id}", stratum_id, 1) for stratum_id in stratum_ids
        ],
        checked_mark=[
            (f"mark-{stratum_id}", f"tag-{stratum_id}", 1, 9)
            for stratum_id in (*stratum_ids, "untagged")
        ],
        expansion_adjustment=[
            (f"{stratum_id}{n}", stratum_id, 3, "0.500")
            for stratum_id in stratum_ids
            for n in (1, 2)
        ],
        pooled_expansion=[("winter", 1, 1, 7, None, 7)],
    )


def test_run_avoids_extra_scans_when_most_strata_are_stale(
    shuffling_spark, mostly_stale, written_plans
):
    result_df = run.expansion_run_stale(shuffling_spark, mostly_stale)
    plans = "".join(written_plans)
    # Each table is scanned once for its merge. Results are also scanned to find stale scopes
    # and to aggregate the selected and unselected strata.
    expected_scans = {
        "checked_tag": 1,
        "checked_mark": 1,
        "expansion_adjustment": 1,
        "expansion_result": 4,
    }
    assert {
        table: plans.count(f"{mostly_stale}/{table}.parquet")
        for table in expected_scans
    } == expected_scans
    assert not [table for table in expected_scans if f"selected_{table}" in plans]
    assert collect_multiset(result_df, "expansion_id", "marked_fish") == {
        ("a", 4): 1,
        ("b", 2): 1,
    }
