"""Test run identity and point-in-time queries on checked mark history."""

import os
import random
import re
from shutil import copytree

import pytest
from pyspark.sql.functions import col

from tagtally.catalog import JOBS
from tagtally.functions.stamps import RunStamp, StampReusedError
from tagtally.plans import merges
from tagtally.plans.history import checked_mark_as_of
from tagtally.plans.history_sql import CHECKED_MARK_AS_OF
from tagtally.sources.outputs import OutputInUseError, read_mark_history
from tests.support import (
    STAMP,
    assert_same_table,
    collect_multiset,
    fish,
    get_executed_plan,
    rows,
    run_sql,
    stratum,
    utc,
    write_tables,
)


def write_tables_with_mark_count(directory, fish_count: int) -> str:
    return write_tables(
        directory,
        expansion=[stratum("a")],
        recovery_fish=fish("a"),
        checked_tag=[("t", "a", 1)],
        checked_mark=[("m", "t", 1, fish_count)],
    )


def test_detects_input_change_with_same_file_size(spark, tmp_path):
    def write_and_get_size(catch_count: int) -> int:
        write_tables(tmp_path / "in", expansion=[stratum("a", catch_count=catch_count)])
        return os.path.getsize(tmp_path / "in/expansion.parquet")

    original_size = write_and_get_size(100)
    merges.factor_update(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert write_and_get_size(200) == original_size
    with pytest.raises(OutputInUseError):
        merges.factor_update(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_rejects_run_stamp_reuse_with_different_history_rows(spark, tmp_path):
    data_dir = write_tables_with_mark_count(tmp_path / "in", 7)
    history_dir = f"{tmp_path}/history"
    for input_dir in (data_dir, copytree(data_dir, f"{tmp_path}/copy")):
        merges.checked_mark_history(
            spark, input_dir, stamp=STAMP, history_dir=history_dir
        )
    write_tables_with_mark_count(tmp_path / "in", 9)
    with pytest.raises(StampReusedError):
        merges.checked_mark_history(
            spark, data_dir, stamp=STAMP, history_dir=history_dir
        )
    assert collect_multiset(
        read_mark_history(spark, history_dir), "checked_mark_id", "fish_count"
    ) == rows(("m", 7))


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("expansion_run", "output_dir"),
        ("expansion_run_scoped", "history_dir"),
        ("expansion_run_restart", "output_dir"),
        ("checked_mark_sync", "output_dir"),
        ("checked_mark_history", "history_dir"),
        ("pooled_adjustment_sync", "output_dir"),
        ("stratum_adjustment_sync", "output_dir"),
        ("companion_sport_adjustments", "output_dir"),
    ],
)
def test_writing_output_requires_explicit_run_stamp(
    spark, empty_dir, tmp_path, name, folder
):
    with pytest.raises(ValueError, match="its own stamp"):
        JOBS[name](spark, empty_dir, **{folder: str(tmp_path)})


def test_as_of_returns_before_image_of_next_change(spark, tmp_path):
    def make_history_row(
        mark_id: str, fish_count: int | None, end_year: int, tag_id: str = "t"
    ) -> dict:
        return {
            "checked_mark_id": mark_id,
            "checked_tag_id": tag_id,
            "fish_count": fish_count,
            "create_history_datetime": utc(end_year, 1, 1),
        }

    data_dir = write_tables(
        tmp_path,
        checked_tag=[("t", "a", 1)],
        checked_mark=[("edited", "t", 1, 30), ("young", "t", 1, 8, utc(2022, 1, 1))],
        checked_mark_history=[
            make_history_row("edited", 10, end_year=2019),
            *(
                make_history_row("edited", count, end_year=2020)
                for count in (None, 20, 20, 15)
            ),
            make_history_row("deleted", 5, end_year=2016, tag_id="gone"),
        ],
    )
    actual = checked_mark_as_of(spark, data_dir).selectExpr(
        "year(as_of)",
        "checked_mark_id",
        "expansion_id",
        "fish_count",
        "year(valid_until)",
    )
    assert collect_multiset(actual) == rows(
        (2015, "edited", "a", 10, 2019),
        (2015, "deleted", None, 5, 2016),
        (2019, "edited", "a", 20, 2020),
        (2022, "edited", "a", 30, None),
        (2022, "young", "a", 8, None),
    )


def test_as_of_preaggregates_before_shuffle_and_explodes_timestamps_after(
    shuffling_spark, tmp_path
):
    plan = get_executed_plan(
        checked_mark_as_of(shuffling_spark, write_tables_with_mark_count(tmp_path, 7))
    )
    assert "as_of#" not in plan[plan.index("Exchange") :]
    assert re.search(
        r"hashpartitioning\(checked_mark_id#\d+, \d+\).*\n.*partial_max", plan
    )


def test_as_of_handles_nulls_ties_and_duplicate_ids(shuffling_spark, tmp_path):
    choice = random.Random(0).choice
    timestamps = [
        utc(year, 1, 1) for year in (2014, 2015, 2017, 2019, 2020, 2022, 2023)
    ]

    def make_random_mark() -> dict:
        return {
            "checked_tag_id": choice([None, "t", "twice", "gone"]),
            "adipose_clip_status_code": choice([None, 1, 2]),
            "fish_count": choice([None, 0, 5]),
            "create_datetime": choice([None, *timestamps]),
            "create_history_datetime": choice([None, *timestamps]),
        }

    ids = [None, *map(str, range(150))]
    history = [
        make_random_mark() | {"checked_mark_id": choice(ids)} for _ in range(600)
    ]
    current_tables = {
        "checked_tag": [
            ("t", "a", 1),
            ("twice", "b", 1),
            ("twice", None, 1),
            (None, "c", 1),
        ],
        "checked_mark": [make_random_mark() | {"id": choice(ids)} for _ in range(200)],
    }
    data_dir = write_tables(
        tmp_path / "all", **current_tables, checked_mark_history=history * 2
    )
    # A change with a null timestamp is never later than an as-of time, so it is ignored.
    timestamped_history = [row for row in history if row["create_history_datetime"]]
    reference_dir = write_tables(
        tmp_path / "timed", **current_tables, checked_mark_history=timestamped_history
    )
    actual = checked_mark_as_of(shuffling_spark, data_dir)
    assert_same_table(actual.toArrow(), run_sql(reference_dir, CHECKED_MARK_AS_OF))

    is_as_of_2019 = col("as_of") == utc(2019, 1, 1)
    month_starts = [
        utc(year, month, 1) for year in range(2014, 2024) for month in range(1, 13)
    ]
    for as_of_times in ([utc(2019, 1, 1)] * 2, month_starts):
        snapshots = checked_mark_as_of(shuffling_spark, data_dir, as_of_times)
        assert collect_multiset(snapshots.filter(is_as_of_2019)) == collect_multiset(
            actual.filter(is_as_of_2019)
        )
    assert checked_mark_as_of(shuffling_spark, data_dir, []).isEmpty()


def test_as_of_returns_counts_before_and_after_recount(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    history_dir = f"{tmp_path}/history"
    merges.checked_mark_sync(
        spark,
        write_tables_with_mark_count(tmp_path / "in", 7),
        output_dir,
        STAMP,
        history_dir,
    )
    actual = checked_mark_as_of(
        spark, output_dir, [utc(2023, 1, 1), utc(2025, 1, 1)], history_dir
    )
    assert collect_multiset(actual.selectExpr("year(as_of)", "fish_count")) == rows(
        (2023, 7), (2025, 1)
    )


def test_as_of_prunes_run_partitions_up_to_earliest_timestamp(spark, tmp_path):
    history_dir = tmp_path / "history"
    for month in (1, 2, 3):
        data_dir = write_tables_with_mark_count(tmp_path / f"{month}", 10 * month)
        run_time = utc(2024, month, 1)
        merges.checked_mark_history(
            spark, data_dir, None, RunStamp(run_time, "kim"), str(history_dir)
        )
    for file in history_dir.glob("run=20240[12]*/*.parquet"):
        file.write_text("spoilt for this test, so that opening it fails")

    snapshots = checked_mark_as_of(
        spark, data_dir, [utc(2024, 3, 1), utc(2024, 2, 1)], str(history_dir)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*run#\d+ > 20240201T000000",
        get_executed_plan(snapshots),
    )
    assert "GreaterThan(create_history_datetime,2024-02-01" in get_executed_plan(
        snapshots
    )
    actual = snapshots.selectExpr(
        "month(as_of) AS month", "fish_count", "month(valid_until) AS until"
    )
    assert collect_multiset(actual) == rows((2, 30, 3), (3, 30, None))
