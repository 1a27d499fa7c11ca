"""Test the rules of each merge job on small inputs with hand-computed results."""

from tagtally.catalog import JOBS
from tagtally.functions.stamps import RunStamp
from tagtally.plans import merges
from tagtally.sources.outputs import read_mark_history
from tagtally.sources.tables import Tables
from tests.support import (
    STAMP,
    collect_multiset,
    fish,
    rows,
    stratum,
    utc,
    write_tables,
)


def findings(spark, output_dir):
    return collect_multiset(
        spark.read.parquet(f"{output_dir}/reports/findings"), "reason", "subject_id"
    )


def test_result_sync_merges_recomputed_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[stratum("a", category_code=5), stratum("fishless")],
        recovery_fish=fish("a", 1, 3)
        + fish("a", 2)
        + fish("a", 8)
        + fish("a", 5)
        + fish("gone"),
        expansion_result=[
            ("a", 1, 3),
            ("a", 1, 9),
            ("a", 2, None),
            ("a", 3, 4),
            ("a", 4, 0),
            ("a", 5, 7),
            ("fishless", 1, 2),
            ("fishless", 2, None),
            ("gone", 1, 6),
        ],
    )
    merged = merges.result_sync(spark, data_dir, f"{tmp_path}/out")
    assert collect_multiset(merged) == rows(
        ("a", 1, 3, "keep"),
        ("a", 1, 3, "update"),
        ("a", 2, 1, "update"),
        ("a", 4, 0, "keep"),
        ("a", 5, 7, "keep"),
        ("a", 8, 1, "insert"),
        ("fishless", 2, None, "keep"),
        ("gone", 1, 6, "keep"),
    )
    assert collect_multiset(
        Tables(spark, f"{tmp_path}/out")["expansion_result"]
    ) == collect_multiset(merged.drop("action"))


def test_mark_sync_merges_recomputed_counts_and_writes_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[
            stratum(stratum_id) for stratum_id in ("one", "none", "two", "unmarked")
        ],
        recovery_fish=fish("one", copies=2)
        + fish("one", None, external_mark_id="undt")
        + fish("one", external_mark_id="unknown")
        + fish("none", external_mark_id="intact")
        + fish("two")
        + fish("unmarked", external_mark_id="padded"),
        checked_tag=[
            ("t1", "one", 1),
            ("t2", "two", 1),
            ("t3", "two", 1),
            ("t4", "unmarked", 1),
            ("t5", "unmarked", 2),
        ],
        checked_mark=[
            ("stale", "t1", 1, 9, utc(2019, 1, 1), "clerk"),
            ("surplus", "t1", 2, 9),
            ("blank", "t1", 3, None),
            ("other-status", "t1", 5, 9),
            ("ambiguous", "t2", 1, 9),
            ("with-tag", "t4", 5, 9),
            ("undetected", "t5", 1, 9),
        ],
    )
    output_dir = f"{tmp_path}/out"
    assert collect_multiset(
        merges.checked_mark_sync(spark, data_dir, output_dir, STAMP)
    ) == rows(
        ("stale", "t1", "one", 1, 2, "update"),
        ("blank", "t1", "one", 3, None, "keep"),
        (None, "t1", "one", 4, 1, "insert"),
        ("other-status", "t1", "one", 5, 9, "keep"),
        (None, None, "none", 2, 1, "insert"),
        ("ambiguous", "t2", "two", 1, 9, "keep"),
        ("undetected", "t5", "unmarked", 1, 9, "keep"),
    )
    output_tables = Tables(spark, output_dir)
    tags = output_tables["checked_tag"].withColumnRenamed("id", "checked_tag_id")
    marks = output_tables["checked_mark"].join(tags, "checked_tag_id")
    assert collect_multiset(
        marks.filter(marks.create_datetime == STAMP.time), "expansion_id", "create_user"
    ) == (rows(("one", "o'neil"), ("none", "o'neil")))
    assert collect_multiset(
        marks.filter(marks.modify_datetime == STAMP.time), "create_user", "modify_user"
    ) == (rows(("clerk", "o'neil")))
    history = read_mark_history(spark, f"{output_dir}/checked_mark_history")
    assert collect_multiset(
        history, "checked_mark_id", "fish_count", "modify_user", "cause"
    ) == rows(
        ("stale", 9, None, "update"),
        ("surplus", 9, None, "delete"),
        ("with-tag", 9, None, "delete"),
    )
    assert findings(spark, output_dir) == rows(("several_tags", "two"))


def test_history_append_is_idempotent_per_run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[stratum("a")],
        checked_tag=[("t", "a", 1)],
        checked_mark=[("m", "t", 1, 9)],
    )
    history_dir = f"{tmp_path}/history"
    row_counts = []
    for stamp in (STAMP, STAMP, RunStamp(utc(2024, 4, 1), "later")):
        merges.checked_mark_history(
            spark, data_dir, stamp=stamp, history_dir=history_dir
        )
        row_counts.append(read_mark_history(spark, history_dir).count())
    assert row_counts == [1, 1, 2]
    merges.checked_mark_sync(spark, data_dir, stamp=STAMP, history_dir=history_dir)
    assert read_mark_history(spark, history_dir).count() == 2


def test_pool_sync_updates_pools_unless_scope_is_blocked(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[
            stratum("a", "stale", time_period_number=3),
            stratum("b", "stale", time_period_number=5, category_code=4),
            stratum("c", "bare"),
            stratum("d", "current"),
            stratum("e", "blocked", run_year=2019),
            stratum("f", run_year=2019, pooled_data_indicator=True),
            stratum("g", "stale", run_year=2020),
            stratum("h", "unstored", run_year=2020),
        ],
        pooled_expansion=[
            ("stale", 1, 1, 7, "0.10", 7),
            ("bare",),
            ("current", 1, 1, 100, "0.10", 20),
            ("blocked", 1, 1, 7, "0.10", 7),
        ],
    )
    assert collect_multiset(
        merges.pool_sync(spark, data_dir, f"{tmp_path}/out")
    ) == rows(
        ("stale", 1, 5, 200, None, 40, True),
        ("bare", None, None, None, None, None, False),
        ("current", 1, 1, 100, "0.10", 20, False),
        ("blocked", 1, 1, 7, "0.10", 7, False),
    )
    assert findings(spark, f"{tmp_path}/out") == rows(
        ("flag_without_pool", "f"), ("missing_pool", "unstored")
    )
    updated_pools = merges.pool_sync(spark, data_dir, set_begin=True).filter("edited")
    assert collect_multiset(updated_pools) == rows(("stale", 3, 5, 200, None, 40, True))


def test_stratum_adjustment_sync_does_not_update_values_of_one_or_less(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[
            stratum(stratum_id)
            for stratum_id in ("a", "lossless", "resultless", "extreme")
        ],
        expansion_result=[
            ("a", 1, 16),
            ("a", 4, 1),
            ("a", 8, 17),
            ("lossless", 1, 5),
            ("extreme", 1, 1),
            ("extreme", 8, 50_000),
        ],
        expansion_adjustment=[
            ("stale", "a", 8, "1.500"),
            ("by-hand", "a", 8, "0.900"),
            ("needless", "a", 3, "1.500"),
            ("blank", "a", 4, None),
            ("any-type", "lossless", 2, "0.900"),
            ("untouched", "resultless", 8, "1.500"),
        ],
    )
    assert collect_multiset(
        merges.stratum_adjustment_sync(spark, data_dir, f"{tmp_path}/out", STAMP)
    ) == rows(
        ("stale", "a", 8, "2.000", "update"),
        ("by-hand", "a", 8, "0.900", "keep"),
        ("blank", "a", 4, None, "keep"),
        (None, "a", 4, "1.062", "insert"),
        ("untouched", "resultless", 8, "1.500", "keep"),
    )
    assert findings(spark, f"{tmp_path}/out") == rows(
        ("below_one", "by-hand"),
        ("no_value", "blank"),
        ("repeated_key", "a"),
        ("derived_too_large", "extreme"),
    )


def test_incomplete_pool_adjustments_are_deleted_and_reinserted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        expansion=[
            stratum("a", "p"),
            stratum("b", "p", category_code=5, run_year=2019),
            stratum("resultless", "p"),
            stratum("c", "unexpanded", category_code=3),
        ],
        expansion_result=[("a", 1, 4), ("b", 8, 1), ("c", 1, 1)],
        pooled_adjustment=[
            ("equal", "p", 8, "1.250"),
            ("ignored", "unexpanded", 8, "1.250"),
        ],
    )
    assert collect_multiset(merges.pooled_adjustment_sync(spark, data_dir)) == rows(
        (None, "p", 8, "1.250", "insert"), ("ignored", "unexpanded", 8, "1.250", "keep")
    )


def test_purges_zero_total_results_only_for_unpooled_strata(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[stratum("a"), stratum("pooled", "p"), stratum("counted")],
        expansion_result=[
            ("a", 1, 0),
            *[("a", 5, 3)] * 2,
            ("pooled", 1, 0),
            ("counted", 9, 1),
        ],
    )
    purged = merges.result_purge_zero(spark, data_dir, f"{tmp_path}/out")
    assert collect_multiset(purged) == rows(("a", 1, 0), ("a", 5, 3), ("a", 5, 3))
    assert collect_multiset(
        Tables(spark, f"{tmp_path}/out")["expansion_result"]
    ) == rows(("pooled", 1, 0), ("counted", 9, 1))


def test_pooled_indicator_selects_pool_or_stratum_factor(spark, tmp_path):
    strata = [
        stratum("own"),
        stratum("pooled", "p"),
        stratum("unflagged", "p", pooled_data_indicator=False),
        stratum("undecided", pooled_data_indicator=None),
        stratum("bare-pool", "bare"),
        stratum("unsampled", tag_checked_count=0),
        stratum("voluntary", category_code=2),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[row | {"expansion_factor_qty": "5.00"} for row in strata],
        pooled_expansion=[("p", 1, 1, 90, None, 10), ("bare",)],
        pooled_adjustment=[("x", "p", 3, "2.000")],
        expansion_adjustment=[
            ("y", "own", 8, "1.100"),
            ("z", "own", 8, "1.200"),
            ("low", "own", 4, "0.500"),
            ("blank", "own", 4, None),
        ],
    )
    output_dir = f"{tmp_path}/out"
    assert collect_multiset(
        merges.factor_update(spark, data_dir, output_dir).drop("old_factor")
    ) == rows(
        ("own", "6.00", True),
        ("pooled", "18.00", True),
        ("unflagged", "5.00", False),
        ("undecided", "5.00", False),
        ("bare-pool", None, True),
        ("unsampled", "5.00", False),
        ("voluntary", "5.00", False),
    )
    before, after = (
        Tables(spark, directory)["expansion"] for directory in (data_dir, output_dir)
    )
    assert collect_multiset(after.drop("expansion_factor_qty")) == collect_multiset(
        before.drop("expansion_factor_qty")
    )
    assert findings(spark, output_dir) == rows(
        ("no_catch_or_sample", "bare-pool"), ("pool_without_flag", "unflagged")
    )


def test_snout_count_updates_only_when_old_and_new_values_are_non_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        expansion=[
            stratum("a", snout_count=1),
            stratum("unset"),
            stratum("bare", snout_count=1),
        ],
        expansion_result=[("a", 1, 2), ("a", 5, 3), ("a", 2, None), ("unset", 1, 2)],
    )
    assert collect_multiset(merges.snout_count_update(spark, data_dir)) == rows(
        ("a", 1, 5, 5, True),
        ("unset", None, 2, None, False),
        ("bare", 1, None, 1, False),
    )


def test_out_of_range_values_are_reported_and_not_clamped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[
            stratum("huge", catch_count=1, tag_checked_count=10),
            stratum("also-huge", category_code=2),
            stratum("negative", "p"),
        ],
        recovery_fish=fish("huge") + fish("huge", 8, copies=20_000),
        expansion_result=[
            ("huge", 1, 1),
            ("huge", 8, 20_000),
            ("also-huge", 1, 1),
            ("also-huge", 8, 20_000),
        ],
        expansion_adjustment=[("old", "huge", 8, "2.000")],
        pooled_expansion=[("p", 1, 1, -10_000, None, 1)],
    )
    for job_name in ("factor_rebuild", "stream_factor_refresh"):
        overflow_df = JOBS[job_name](spark, data_dir).filter("expansion_id = 'huge'")
        assert collect_multiset(overflow_df, "adj8", "adj3", "factor") == rows(
            (None, "1.000", "2000.10")
        )
    adjustments = JOBS["stratum_tag_adjustments"](spark, data_dir)
    assert collect_multiset(adjustments, "t8", "adj8", "adj3") == rows(
        *[(20_000, None, "1.000")] * 2
    )
    comparison = JOBS["adjustment_compare"](spark, data_dir).filter(
        "result_type_code = 8"
    )
    assert collect_multiset(
        comparison, "unit_id", "new_qty", "stored_qty", "differs"
    ) == rows(("huge", None, "2.000", True), ("also-huge", None, None, True))

    merged = merges.stratum_adjustment_sync(
        spark, data_dir, f"{tmp_path}/adjusted", STAMP
    )
    assert collect_multiset(merged) == rows(("old", "huge", 8, "2.000", "keep"))
    assert findings(spark, f"{tmp_path}/adjusted") == rows(
        ("derived_too_large", "huge"), ("derived_too_large", "also-huge")
    )
    merges.factor_update(spark, data_dir, f"{tmp_path}/expanded")
    assert ("factor_too_low", "negative") in findings(spark, f"{tmp_path}/expanded")
