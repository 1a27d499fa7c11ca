"""Runs on year-partitioned tables match unpartitioned runs and access only relevant partitions."""

import re
from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest

from tagtally.codes import Scope
from tagtally.functions.stamps import RunStamp
from tagtally.plans import merges, run
from tagtally.plans.layouts import split_by_year
from tagtally.sources.schemas import POOL_JOIN_KEYS
from tagtally.sources.tables import Tables
from tests.support import (
    STAMP,
    build_arrow_table,
    collect_multiset,
    fish,
    get_executed_plan,
    rows,
    state,
    stratum,
    utc,
    write_tables,
)

NULL_YEAR_PARTITION = "run_year=__HIVE_DEFAULT_PARTITION__"
STRATUM_CHILD_TABLES = "recovery_fish expansion_result checked_tag checked_mark expansion_adjustment".split()


def list_written_partitions(output_dir: Path) -> set[str]:
    """Return ``<table>/<year>`` for each partition that a job has written."""
    partition_dirs = output_dir.glob("*.parquet/run_year=*")
    return {
        f"{path.parent.stem}/{path.name.removeprefix('run_year=')}"
        for path in partition_dirs
    }


@pytest.fixture(scope="module")
def split_dir(spark, unruly_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("split"))
    split_by_year(spark, unruly_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def winter_dir(spark, tmp_path_factory) -> str:
    """Partitioned tables with a pool spanning 2017 and 2018, and an up-to-date stratum in 2016."""
    base_dir = tmp_path_factory.mktemp("winter")
    input_dir = write_tables(
        base_dir / "flat",
        expansion=[
            stratum(
                "settled", run_year=2016, expansion_factor_qty="5.00", snout_count=1
            ),
            stratum("december", "winter", run_year=2017),
            stratum("january", "winter", snout_count=9),
        ],
        pooled_expansion=[("winter", 1, 1, 7, None, 7)],
        recovery_fish=[
            *fish("settled"),
            *fish("december", 8),
            *fish("january", copies=4),
        ],
        expansion_result=[("settled", 1, 1), ("december", 8, 1), ("january", 1, 2)],
    )
    split_by_year(spark, input_dir, f"{base_dir}/split")
    return f"{base_dir}/split"


def test_scoped_run_reads_and_writes_only_its_year_partition(
    spark, unruly_dir, split_dir, tmp_path, written_plans
):
    run.expansion_run_scoped(spark, split_dir, f"{tmp_path}/split", stamp=STAMP)
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    for table in [*STRATUM_CHILD_TABLES, "expansion", *POOL_JOIN_KEYS]:
        table_scans = [
            scan for scan in scans if f"{split_dir}/{table}.parquet/run_year" in scan
        ]
        assert table_scans and all(
            re.search(r"PartitionFilters: \[[^]]*run_year", scan)
            for scan in table_scans
        )
    for table in ["expansion", *STRATUM_CHILD_TABLES[1:]]:
        partitions = {
            path.name for path in tmp_path.glob(f"split/{table}.parquet/run_year=*")
        }
        assert partitions - {NULL_YEAR_PARTITION} == {"run_year=2018"}

    run.expansion_run_scoped(spark, unruly_dir, f"{tmp_path}/flat", stamp=STAMP)
    next_run_args = ([Scope(2019, "45", "1")], RunStamp(utc(2024, 4, 1), "kim"))
    for layout in ("split", "flat"):
        run.expansion_run_scoped(
            spark, f"{tmp_path}/{layout}", f"{tmp_path}/{layout}-2", *next_run_args
        )
    assert state(spark, f"{tmp_path}/split-2") == state(spark, f"{tmp_path}/flat-2")


def test_pool_index_prunes_partitions_to_pool_years(
    spark, winter_dir, tmp_path, written_plans
):
    result_df = run.expansion_run_scoped(spark, winter_dir, str(tmp_path), stamp=STAMP)
    assert collect_multiset(result_df, "pooled_catch_count", "adj8") == rows(
        (100, "1.250")
    )
    for table in ("expansion", "pooled_expansion"):
        scan_pattern = rf"/{table}.parquet/run_year.*PartitionFilters: \[run_year#\d+ IN \(2017,2018\)\]"
        assert any(re.search(scan_pattern, plan) for plan in written_plans)
    assert "pooled_expansion/2017" in list_written_partitions(tmp_path)
    assert (
        Tables(spark, str(tmp_path)).pool_index.path
        == Tables(spark, winter_dir).pool_index.path
    )


def test_pool_index_is_invalidated_and_rebuilt_after_manual_edit(
    spark, winter_dir, tmp_path
):
    merges.factor_update(spark, winter_dir, f"{tmp_path}/edited")
    assert Tables(spark, f"{tmp_path}/edited").pool_index
    late_stratum = build_arrow_table(
        "expansion", [stratum("late", "winter")]
    ).drop_columns("run_year")
    (partition_dir := tmp_path / "edited/expansion.parquet/run_year=2019").mkdir()
    pq.write_table(late_stratum, partition_dir / "by-hand.parquet")
    assert Tables(spark, f"{tmp_path}/edited").pool_index is None

    edited_dir = f"{tmp_path}/edited"
    scopes = [Scope(2019, "45", "1")]
    result_df = run.expansion_run_scoped(
        spark, edited_dir, f"{tmp_path}/run", scopes, STAMP
    )
    assert collect_multiset(result_df, "pooled_catch_count", "adj8") == rows(
        (100, "1.500")
    )
    tables = Tables(spark, f"{tmp_path}/run")
    assert tables["pooled_expansion"].count() == 1
    years = tables.pool_index.years_of(tables["expansion"].filter("id = 'december'"))
    assert sorted(years) == [2017, 2018, 2019]


@pytest.mark.parametrize(
    ("job", "changed"),
    [(merges.factor_update, [2017, 2018]), (merges.snout_count_update, [2018])],
)
def test_writes_only_partitions_with_changed_strata(
    spark, winter_dir, tmp_path, job, changed
):
    job(spark, winter_dir, f"{tmp_path}/first")
    assert list_written_partitions(tmp_path / "first") == {
        f"expansion/{year}" for year in changed
    }
    rerun_df = job(spark, f"{tmp_path}/first", f"{tmp_path}/second")
    assert collect_multiset(rerun_df, "changed") == rows(*[(False,)] * 3)
    assert list_written_partitions(tmp_path / "second") == set()
    assert Tables(spark, f"{tmp_path}/second")["expansion"].count() == 3


def test_full_run_writes_only_changed_partitions(spark, winter_dir, tmp_path):
    run.expansion_run(spark, winter_dir, f"{tmp_path}/first", STAMP)
    partitions = list_written_partitions(tmp_path / "first")
    assert {name for name in partitions if name.startswith("expansion")} == {
        "expansion/2017",
        "expansion/2018",
        "expansion_result/2018",
    }
    later_stamp = RunStamp(utc(2024, 4, 1), "kim")
    run.expansion_run(spark, f"{tmp_path}/first", f"{tmp_path}/second", later_stamp)
    assert list_written_partitions(tmp_path / "second") == set()
    assert state(spark, f"{tmp_path}/second") == state(spark, f"{tmp_path}/first")


def test_full_run_on_partitioned_tables_matches_unpartitioned(
    spark, unruly_dir, split_dir, tmp_path
):
    for layout, input_dir in (("split", split_dir), ("flat", unruly_dir)):
        run.expansion_run(spark, input_dir, f"{tmp_path}/{layout}", STAMP)
    assert state(spark, f"{tmp_path}/split") == state(spark, f"{tmp_path}/flat")


def test_child_rows_are_found_after_stratum_year_is_corrected(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        expansion=[stratum("a", run_year=2017)],
        recovery_fish=fish("a", copies=3),
        expansion_result=[("a", 1, 1)],
    )
    split_by_year(spark, input_dir, f"{tmp_path}/split")
    edited_dir = f"{tmp_path}/edited"
    copytree(
        f"{tmp_path}/split", edited_dir, ignore=ignore_patterns("expansion.parquet")
    )
    pq.write_table(
        build_arrow_table("expansion", [stratum("a")]),
        f"{edited_dir}/expansion.parquet",
    )
    for job in (run.expansion_run_scoped, run.expansion_run):
        output_dir = f"{tmp_path}/{job.__name__}"
        job(spark, edited_dir, output_dir, stamp=STAMP)
        results_df = Tables(spark, output_dir).by_year("expansion_result").read()
        assert collect_multiset(results_df) == rows(("a", 1, 3, 2018))
        assert Path(output_dir, "checked_mark.parquet/run_year=2018").exists()


@pytest.mark.parametrize("scopes", [None, [Scope(2018, "45", "1")]])
@pytest.mark.parametrize(
    "report", [run.change_report, run.after_snapshot, run.estimate_impact]
)
def test_run_reports_prune_comment_column(
    spark, sample_dir, written_plans, report, scopes
):
    final_plan = get_executed_plan(report(spark, sample_dir, scopes=scopes))
    assert not any("comment_txt" in plan for plan in [*written_plans, final_plan])
    assert scopes or len(written_plans) <= 2
