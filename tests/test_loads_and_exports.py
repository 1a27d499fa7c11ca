"""Test the files written by load and export jobs, including on reruns."""

import re
from functools import partial
from pathlib import Path

import pytest

from tagtally.plans import exports, loads
from tagtally.plans.run import expansion_run_scoped
from tagtally.plans.run_sql import EXPANSION_RUN_SCOPED
from tagtally.plans.stages import stratum_scope
from tagtally.sources.formats import CSV
from tagtally.sources.schemas import SCHEMAS
from tagtally.sources.tables import Tables
from tests.support import (
    assert_same_table,
    collect_multiset,
    get_file_mtimes,
    fish,
    get_executed_plan,
    rows,
    run_sql,
    stratum,
    utc,
    write_tables,
)
from tests.unruly import generate_edge_case_tables

COLUMNS = SCHEMAS["expansion"].names


def write_dump(directory: Path, *strata: dict, header: list[str] = COLUMNS) -> str:
    directory.mkdir()
    lines = [
        header,
        *(["" if s.get(c) is None else str(s[c]) for c in COLUMNS] for s in strata),
    ]
    (directory / "strata.csv").write_text(
        "".join(",".join(line) + "\n" for line in lines)
    )
    return str(directory)


def list_year_partitions(table_path: Path) -> set[str]:
    return {path.name for path in table_path.glob("run_year=*")}


def test_strata_load_is_idempotent(shuffling_spark, unruly_dir, tmp_path):
    source_df = Tables(shuffling_spark, unruly_dir)["expansion"]
    CSV.writer(source_df).save(f"{tmp_path}/dump")
    for _ in range(2):
        loads.strata_load(shuffling_spark, f"{tmp_path}/dump", f"{tmp_path}/out")
    assert collect_multiset(
        Tables(shuffling_spark, f"{tmp_path}/out")["expansion"]
    ) == collect_multiset(source_df)
    parquet_df = shuffling_spark.read.parquet(f"{tmp_path}/out/expansion.parquet")
    assert collect_multiset(parquet_df, *COLUMNS) == collect_multiset(source_df)


def test_strata_load_overwrites_input_years_and_quarantines_bad_records(
    spark, tmp_path
):
    output_dir = f"{tmp_path}/out"
    first_dump = write_dump(
        tmp_path / "first", stratum("kept", run_year=2017), stratum("replaced")
    )
    # The last two records are corrupted on purpose for this test.
    second_dump = write_dump(
        tmp_path / "second",
        stratum("new"),
        stratum("garbled", run_year=2017, catch_count="many"),
        stratum("yearless", run_year=None),
    )
    loads.strata_load(spark, first_dump, output_dir)
    assert collect_multiset(
        loads.strata_load(spark, second_dump, output_dir), "id"
    ) == rows(("kept",), ("new",))
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/expansion")
    assert collect_multiset(
        quarantine_df.selectExpr("id", "outcome", "raw_record LIKE '%,many,%'")
    ) == rows(("garbled", "malformed", True), ("yearless", "no_key", None))


def test_strata_load_rejects_mismatched_header(spark, tmp_path):
    dump_dir = write_dump(tmp_path / "dump", stratum("a"), header=COLUMNS[::-1])
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        loads.strata_load(spark, dump_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out/expansion.parquet").exists()


def test_recovery_load_stores_or_quarantines_every_input_row(
    spark, sample_dir, unruly_dir, tmp_path
):
    loads.recovery_load(spark, sample_dir, str(tmp_path))
    loads.recovery_load(spark, unruly_dir, str(tmp_path))
    loaded_df = Tables(spark, str(tmp_path))["recovery_fish"]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/recovery_fish")
    assert quarantine_df.filter("outcome = 'ok'").isEmpty()
    source_df = Tables(spark, unruly_dir)["recovery_fish"]
    assert collect_multiset(loaded_df) + collect_multiset(
        quarantine_df, *loaded_df.columns
    ) == collect_multiset(source_df)
    parquet_df = spark.read.parquet(f"{tmp_path}/recovery_fish.parquet")
    assert collect_multiset(parquet_df, *loaded_df.columns) == collect_multiset(
        loaded_df
    )


def test_loaded_tables_support_scoped_runs_with_partition_pruning(
    spark, unruly_dir, tmp_path
):
    other_tables = generate_edge_case_tables(seed=1) | {"expansion": None}
    warehouse_dir = write_tables(tmp_path / "warehouse", **other_tables)
    CSV.writer(Tables(spark, unruly_dir)["expansion"]).save(f"{tmp_path}/dump")
    loads.strata_load(spark, f"{tmp_path}/dump", warehouse_dir)
    actual = expansion_run_scoped(spark, warehouse_dir)
    assert_same_table(actual.toArrow(), run_sql(unruly_dir, EXPANSION_RUN_SCOPED))
    assert re.search(
        r"PartitionFilters: \[[^]]*2018",
        get_executed_plan(stratum_scope(spark, warehouse_dir)),
    )


def test_incremental_recount_rewrites_only_changed_partitions(spark, tmp_path):
    late_arrival = {"create_datetime": utc(2022, 1, 1)}
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[
            stratum("touched"),
            stratum("untouched"),
            stratum("emptied", run_year=2019),
            stratum("correct", run_year=2020),
        ],
        recovery_fish=fish("touched")
        + fish("touched", **late_arrival)
        + fish("untouched")
        + fish("emptied", 5, **late_arrival)
        + fish("correct", **late_arrival),
        expansion_result=[
            ("touched", 1, 1),
            ("untouched", 1, 9),
            ("emptied", 1, 9),
            ("correct", 1, 1),
            ("gone", 1, 9),
        ],
    )
    output_dir = f"{tmp_path}/out"
    assert collect_multiset(
        loads.incremental_recount(spark, data_dir, output_dir, since=utc(2022, 1, 1))
    ) == rows(
        ("touched", 2018, 1, 1, 2, "update"), ("emptied", 2019, 1, 9, 0, "delete")
    )
    assert collect_multiset(Tables(spark, output_dir)["expansion_result"]) == rows(
        ("touched", 1, 2), ("untouched", 1, 9), ("correct", 1, 1), ("gone", 1, 9)
    )
    (backup_dir,) = Path(output_dir, "_replaced/expansion_result.parquet").iterdir()
    assert list_year_partitions(backup_dir) == {"run_year=2018", "run_year=2019"}

    mtimes_before = get_file_mtimes(output_dir)
    assert loads.incremental_recount(
        spark, data_dir, output_dir, since=utc(2022, 1, 1)
    ).isEmpty()
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize(
    "at_first", [[], [stratum("a", run_year=2017)]], ids=["late", "corrected"]
)
def test_incremental_recount_finds_rows_in_another_year_partition(
    spark, tmp_path, at_first
):
    output_dir = f"{tmp_path}/out"
    existing_results = [("a", 1, 1), ("other", 1, 9)]
    first_dir = write_tables(
        tmp_path / "first", expansion=at_first, expansion_result=existing_results
    )
    assert loads.incremental_recount(spark, first_dir, output_dir).isEmpty()
    late_recoveries = fish("a", copies=3, create_datetime=utc(2023, 1, 1))
    second_dir = write_tables(
        tmp_path / "second", expansion=[stratum("a")], recovery_fish=late_recoveries
    )
    assert collect_multiset(
        loads.incremental_recount(spark, second_dir, output_dir)
    ) == rows(("a", 2018, 1, 1, 3, "update"))
    assert collect_multiset(
        spark.read.parquet(f"{output_dir}/expansion_result.parquet")
    ) == rows(("a", 1, 3, 2018), ("other", 1, 9, None))


@pytest.mark.parametrize(
    "export", [exports.catch_sample_export, exports.recovery_export]
)
def test_export_overwrites_only_partitions_for_input_years(spark, tmp_path, export):
    def write_input(dir_name: str, *strata: dict) -> str:
        recoveries = [
            recovery
            for row in strata
            if row["id"] != "unfit"
            for recovery in fish(row["id"])
        ]
        return write_tables(
            tmp_path / dir_name, expansion=list(strata), recovery_fish=recoveries
        )

    output_dir = f"{tmp_path}/out"
    first_batch = [
        stratum("kept", run_year=2017),
        stratum("replaced"),
        stratum("gone", run_year=2019),
    ]
    second_batch = [
        stratum("new"),
        stratum("unfit", run_year=2019, fishery_id="nowhere"),
    ]
    export(spark, write_input("first", *first_batch), output_dir)
    exported = export(spark, write_input("second", *second_batch), output_dir)
    assert collect_multiset(exported, "expansion_id", "run_year") == rows(
        ("kept", 2017), ("new", 2018)
    )
    if export is exports.recovery_export:
        read_export = partial(spark.read.parquet, f"{output_dir}/recoveries")
    else:
        read_export = partial(spark.read.csv, f"{output_dir}/catch_sample", header=True)
    assert collect_multiset(read_export(), "expansion_id", "run_year") == rows(
        ("kept", 2017), ("new", 2018)
    )
    assert read_export(recursiveFileLookup=True).count() == 2


def test_catch_sample_export_writes_csv_and_reports_excluded_rows(spark, tmp_path):
    strata = [
        stratum("a", expansion_location_code=""),
        stratum("b", species_id="nowhere"),
    ]
    data_dir = write_tables(tmp_path / "in", expansion=strata)
    exports.catch_sample_export(spark, data_dir, str(tmp_path))
    (export_file,) = tmp_path.glob("catch_sample/run_year=2018/*.csv")
    header, record = export_file.read_text().splitlines()
    assert header.startswith("expansion_id,fishery_code,species_code,")
    assert record == 'a,45,1,1,"",1,100,20,0,0,0,0,0,0,0,'
    (excluded_file,) = tmp_path.glob("left_out/run_year=2018/*.csv")
    assert excluded_file.read_text().splitlines()[1:] == [
        "b,bay,nowhere,unknown_species"
    ]
