"""Test every report against hand-calculated results for a small season dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tagtally.catalog import JOBS
from tests.support import collect_multiset, fish, rows, stratum, utc, write_tables

SELECTIVE = {"sample_agency_code": "A", "selective_fishery_type_code": "S"}
NO_CATCH = {"catch_count": None, "tag_checked_count": None}

SEASON_TABLES = {
    "expansion": [
        stratum("a", snout_count=7, expansion_factor_qty="5.00", **SELECTIVE),
        stratum(
            "b",
            "p",
            time_period_number=2,
            catch_count=60,
            tag_checked_count=10,
            **SELECTIVE
        )
        | {"snout_count": 2, "expansion_factor_qty": "4.00", "awareness_qty": "0.500"},
        stratum("c", "p", time_period_number=3, catch_count=40, tag_checked_count=0),
        stratum(
            "v", category_code=2, snout_count=1, sample_agency_code="B", **NO_CATCH
        ),
        stratum("x", "lost", run_year=2019, time_period_number=2)
        | {"catch_count": 50, "tag_checked_count": 60},
        stratum("y", run_year=2019, species_id="coho", expansion_location_code=" dock")
        | {"pooled_data_indicator": True},
        stratum("z", run_year=2020, fishery_id="strait", category_code=3, snout_count=1)
        | {"expansion_factor_qty": "5.00"},
    ],
    "recovery_fish": [
        *fish("a", recovery_id=1, tag_code="AB"),
        *fish("a", recovery_id=2, tag_code="AB"),
        *fish("a", recovery_id=2, tag_code="AB", create_datetime=utc(2019, 3, 1)),
        *fish("a", recovery_id=3, tag_code="CD", create_datetime=utc(2021, 1, 1)),
        *fish("a", 8, recovery_id=4, tag_code=None, external_mark_id="intact"),
        *fish(
            "a",
            5,
            recovery_id=5,
            tag_code=None,
            external_mark_id=None,
            fork_length_cm=600,
        ),
        *fish("b", recovery_id=6, tag_code="CD"),
        *fish("b", 3, recovery_id=7, tag_code=None, external_mark_id="undt"),
        *fish("v", recovery_id=8, tag_code="AB"),
        *fish("gone", recovery_id=9, tag_code="AB"),
        *fish("z", recovery_id=10, tag_code="AB", external_mark_id="padded"),
    ],
    "expansion_result": [
        *(("a", 1, 3), ("a", 4, 2), ("a", 8, 1)),
        *(("b", 1, 1), ("b", 3, 1), ("b", 3, 1)),
        *(("z", 1, 1), ("z", 5, 0)),
    ],
    "checked_tag": [
        ("ta", "a", 1),
        ("ta2", "a", 2),
        ("tb", "b", 1),
        ("tb2", "b", 1),
        ("tc", "c", 1),
    ],
    "checked_mark": [
        ("m1", "ta", 1, 3),
        ("m2", "ta", 3, 2),
        ("m3", "ta2", 2, 6),
        ("m4", "tc", 1, 5),
    ],
    "pooled_expansion": [("p", 2, 3, 90, "0.10", 10)],
    "expansion_adjustment": [
        ("e1", "a", 8, "1.200"),
        ("e2", "a", 3, "1.500"),
        ("e3", "v", 8, "0.500"),
    ],
    "pooled_adjustment": [("q1", "p", 3, "2.000"), ("q2", "p", 2, "1.200")],
}

# Maps each job to its select list (with an optional WHERE clause), followed by all expected rows.
EXPECTED = {
    "candidate_strata": (
        "expansion_id, species_code, adjustment_level, factor_candidate",
        *(
            ("a", "1", "stratum", True),
            ("v", "1", "stratum", False),
            ("y", "4", "stratum", True),
        ),
        *(("b", "1", "pool", True), ("c", "1", "pool", True), ("x", "1", "pool", True)),
    ),
    "compare_snapshot": (
        "expansion_id, snout_count, expansion_factor_qty, adj8, adj3, adj4 WHERE run_year = 2018",
        ("a", 7, "5.00", "1.200", "1.500", None),
        ("b", 2, "4.00", None, None, None),
        ("c", None, None, None, None, None),
        ("v", 1, None, "0.500", None, None),
    ),
    "result_grid": (
        "result_type_code, old_count WHERE expansion_id = 'b'",
        *((1, 1), (2, 0), (3, 1), (4, 0), (5, 0), (6, 0), (7, 0), (8, 0), (9, 0)),
    ),
    "recovery_counts": (
        "*",
        *(("a", 1, 4, True), ("a", 5, 1, False), ("a", 8, 1, True)),
        *(("b", 1, 1, True), ("b", 3, 1, True), ("v", 1, 1, True), ("z", 1, 1, True)),
    ),
    "recovery_counts_wide": (
        "* WHERE expansion_id < 'v'",
        ("a", 4, 0, 0, 0, 0, 1, 0),
        ("b", 1, 0, 1, 0, 0, 0, 0),
        ("c", 0, 0, 0, 0, 0, 0, 0),
    ),
    "snout_count_diff": ("*", ("a", 1, 1, 3, 4), ("a", 1, 4, 2, 0), ("v", 2, 1, 0, 1)),
    "mark_code_counts": (
        "*",
        *(
            ("a", "5000", 4),
            ("a", "0013", 1),
            ("b", "5000", 1),
            ("b", "UNDT", 1),
            ("c", None, 0),
        ),
        *(("v", "5000", 1), ("x", None, 0), ("y", None, 0), ("z", "UNDT ", 1)),
    ),
    "mark_class_counts": (
        "* WHERE expansion_id IN ('a', 'b', 'z')",
        *(("a", 4, 1, 0, 0, 5), ("b", 1, 0, 0, 1, 2), ("z", 0, 0, 0, 0, 0)),
    ),
    "pooled_rows": (
        "pooled_expansion_id, expansion_id, pool_stored",
        *(("p", "b", True), ("p", "c", True), ("lost", "x", False), (None, "y", False)),
    ),
    "pooled_rollup": ("*", ("p", 2, 2, 3, 100, 10, 1), ("lost", 1, 2, 2, 50, 60, 1)),
    "pool_stage_status": (
        "*",
        (2018, "bay", "chinook", 2, 0, 0, "ready"),
        (2019, "bay", "chinook", 1, 0, 1, "missing_pool"),
        (2019, "bay", "coho", 1, 1, 0, "inconsistent"),
        (2020, "strait", "chinook", 0, 0, 0, "no_pools"),
    ),
    "pooled_tag_adjustments": (
        "*",
        ("p", 1, 0, 2, 0, 0, 0, 0, "1.000", "3.000", "1.000"),
    ),
    "stratum_tag_adjustments": (
        "*",
        ("a", 3, 0, 0, 2, 0, 1, 0, "1.200", "1.000", "1.667"),
    ),
    "adjustment_compare": (
        "*",
        ("pool", "p", 3, "3.000", "2.000", 1, True),
        ("pool", "p", 4, "1.000", None, 0, True),
        ("pool", "p", 8, "1.000", None, 0, True),
        ("stratum", "a", 3, "1.000", "1.500", 1, True),
        ("stratum", "a", 4, "1.667", None, 0, True),
        ("stratum", "a", 8, "1.200", "1.200", 1, False),
        ("stratum", "v", 8, None, "0.500", 1, True),
    ),
    "factor_inputs": (
        "*",
        ("a", "stratum", 100, 20, "0.000", "1.200", "1.500", "1.000"),
        ("b", "pool", 90, 10, "0.500", "1.000", "2.000", "1.000"),
        ("c", "pool", 90, 10, "0.000", "1.000", "2.000", "1.000"),
    ),
    "expansion_factor": (
        "expansion_id, factor, capped",
        *(("a", "9.00", False), ("b", "3.60", False), ("c", "18.00", False)),
    ),
    "result_changes": (
        "*",
        *(
            ("a", 1, 3, 4, "update"),
            ("a", 4, 2, 0, "delete"),
            ("v", 1, None, 1, "insert"),
        ),
    ),
    "checked_tag_changes": (
        "*",
        *(("b", "tb", "conflict", 0), ("b", "tb2", "conflict", 0)),
        *(("c", "tc", "delete", 1), ("v", None, "insert", 0)),
    ),
    "mark_targets": (
        "* WHERE fish_count > 0 OR expansion_id <> 'v'",
        *(("a", "ta", 1, 4, True), ("a", "ta", 2, 1, False), ("a", "ta", 3, 0, True)),
        *(("a", "ta", 4, 0, False), ("v", None, 1, 1, False)),
    ),
    "checked_mark_changes": (
        "*",
        ("a", "m1", 1, 3, 4, "update", False),
        ("a", "m2", 3, 2, 0, "delete", False),
        ("a", None, 2, None, 1, "insert", False),
        ("c", "m4", 1, 5, 0, "delete", True),
        ("v", None, 1, None, 1, "insert", True),
    ),
    "pooled_edits": (
        "id, old_pooled_catch_count, pooled_catch_count, pooled_catch_coefficient_of_variation_qty",
        ("p", 90, 100, None),
    ),
    "adjustment_changes": (
        "*",
        ("pool", "p", "q1", 3, "2.000", None, "delete", "incomplete_pool"),
        ("pool", "p", "q2", 2, "1.200", None, "delete", "incomplete_pool"),
        ("pool", "p", None, 3, None, "3.000", "insert", "incomplete_pool"),
        ("stratum", "a", "e2", 3, "1.500", None, "delete", "new_value"),
        ("stratum", "a", None, 4, None, "1.667", "insert", "new_value"),
    ),
    "factor_changes": (
        "*",
        ("a", "5.00", "9.00"),
        ("b", "4.00", "3.60"),
        ("c", None, "18.00"),
    ),
    "snout_count_changes": ("*", ("a", 7, 6), ("b", 2, 3)),
    "pooled_consistency_errors": (
        "*",
        ("y", 2019, "bay", "coho", None, "flag_without_pool"),
    ),
    "pooled_missing_ids": ("*", (2019, "bay", "chinook", "lost", 1)),
    "pools_missing_results": ("*", ("p", "c", 2), ("lost", "x", 0)),
    "factor_input_errors": ("*", ("b", "awareness_with_pool")),
    "adjustment_errors": (
        "*",
        ("stratum", "e3", "v", 8, "0.500", "below_one"),
        ("pool", "q2", "p", 2, "1.200", "other_type"),
    ),
    "repeated_key_errors": (
        "*",
        ("expansion_result", "b", 3, 2),
        ("checked_tag", "b", 1, 2),
    ),
    "orphan_errors": (
        "*",
        ("recovery_fish", "expansion_id", "gone", 1),
        ("expansion", "pooled_expansion_id", "lost", 1),
    ),
    "count_reconciliation": (
        "expansion_id, fish_rows, snout_count, result_total, mark_total, spread",
        *(("a", 6, 7, 6, 5, 2), ("b", 2, 2, 3, 0, 3), ("c", 0, 0, 0, 5, 5)),
        *(("v", 1, 1, 0, 0, 1), ("z", 1, 1, 1, 0, 1)),
    ),
    "stale_scopes": ("run_year, strata, stale_strata, total_gap", (2018, 4, 2, 4)),
    "value_errors": (
        "*",
        ("expansion", "x", "sample_above_catch"),
        ("expansion", "y", "untidy_place"),
        ("recovery_fish", "5", "length_out_of_range"),
    ),
    "factor_rebuild": (
        "*",
        ("a", 100, 20, "1.250", "1.000", "1.000", "6.25"),
        ("b", 100, 10, "1.000", "2.000", "1.000", "3.64"),
        ("c", 100, 10, "1.000", "2.000", "1.000", "20.00"),
        ("x", 50, 60, "1.000", "1.000", "1.000", "0.83"),
    ),
    "expanded_tag_estimates": (
        "run_year, tag_code, observed, unexpanded, estimated",
        *(
            (2018, "AB", 4, 1, "15.00"),
            (2018, "CD", 2, 0, "9.00"),
            (2020, "AB", 1, 0, "5.00"),
        ),
    ),
    "tag_fishery_distribution": (
        "*",
        ("AB", "bay", 3, "15.00", 2018, 2018, 0.75),
        ("AB", "strait", 1, "5.00", 2020, 2020, 0.25),
        ("CD", "bay", 2, "9.00", 2018, 2018, 1.0),
    ),
    "top_tag_contributions": (
        "run_year, tag_rank, tag_code, estimated",
        *((2018, 1, "AB", "15.00"), (2018, 2, "CD", "9.00"), (2020, 1, "AB", "5.00")),
    ),
    "pooling_effect": ("*", ("p", 2, 1, 1, 10.0, 6.0), ("lost", 1, 0, 0, 0.0, 0.0)),
    "late_entry_revisions": (
        "run_year, observed, estimated_year_end, estimated_next_year, estimated_final",
        *((2018, 5, "14.00", "19.00", "24.00"), (2020, 1, "5.00", "5.00", "5.00")),
    ),
    "double_entry_effect": ("*", (2018, "bay", "chinook", 1, 1, "5.00")),
    "tag_estimate_precision": (
        "run_year, tag_code, estimated, std_error",
        (2018, "AB", "15.00", 60**0.5),
        (2018, "CD", "9.00", 32**0.5),
        (2020, "AB", "5.00", 20**0.5),
    ),
    "sampling_coverage": (
        "level, strata, total_catch, total_sample, unsampled_catch"
        " WHERE run_year IS DISTINCT FROM 2018",
        *(
            ("species", 1, 50, 60, 0),
            ("species", 1, 100, 20, 0),
            ("fishery", 2, 150, 80, 0),
        ),
        *(("year", 2, 150, 80, 0), ("all", 5, 350, 110, 40)),
    ),
    "tag_loss_rates": (
        "*",
        *(
            (2018, "A", 7, 1 / 7, 1 / 6, 0),
            (2018, "B", 1, 0, 0, 0),
            (2020, None, 1, 0, 0, 0),
        ),
    ),
    "mark_rates": (
        "selective_fishery_type_code, detected_code, clipped, not_clipped, other_status, clip_rate",
        *(("S", 1, 3, 0, 2, 1.0), ("S", 2, 0, 6, 0, 0.0), (None, 1, 5, 0, 0, 1.0)),
    ),
    "season_progress": (
        "run_year, time_period_number, catch_to_date, sample_to_date, prior_catch_to_date",
        *((2018, 1, 100, 20, None), (2018, 2, 160, 30, None), (2018, 3, 200, 30, None)),
        *((2019, 2, 50, 60, 160), (2019, 1, 100, 20, None)),
    ),
    "change_report": (
        "expansion_id, old_snouts, new_snouts, old_factor, new_factor, old_adj8, new_adj8",
        ("a", 7, 5, "5.00", "6.25", "1.200", "1.250"),
        ("b", 2, 3, "4.00", "5.45", None, None),
        ("c", None, None, None, "30.00", None, None),
        ("v", 1, 1, None, None, "0.500", None),
    ),
    "after_snapshot": (
        "expansion_id, snout_count, result_total, expansion_factor_qty, adj8"
        " WHERE run_year <> 2019",
        *(
            ("a", 5, 5, "6.25", "1.250"),
            ("b", 3, 3, "5.45", None),
            ("v", 1, 1, None, None),
        ),
        *(("c", None, None, "30.00", None), ("z", 1, 1, "5.00", None)),
    ),
    "estimate_impact": (
        "run_year, observed, old_estimate, new_estimate",
        *((2018, 6, "24.00", "30.45"), (2020, 1, "5.00", "5.00")),
    ),
    "expansion_run_restart": (
        "expansion_id, result_rows, tag_rows, mark_rows, history_rows",
        *(("a", 2, 2, 3, 2), ("b", 3, 2, 0, 0), ("c", 0, 0, 0, 1), ("v", 1, 1, 1, 0)),
        *(("x", 0, 0, 0, 0), ("y", 0, 0, 0, 0), ("z", 2, 0, 0, 0)),
    ),
    "stream_result_upsert": (
        "*",
        *(("a", 1, 4, True), ("a", 4, 2, False), ("a", 8, 1, True), ("b", 1, 1, True)),
        *(("b", 3, 1, True), ("v", 1, 1, True), ("z", 1, 1, True), ("z", 5, 0, False)),
    ),
    "stream_factor_refresh": ("*", ("a", 5, "1.250", "1.000", "1.000", "6.25")),
    "stream_mark_class_counts": (
        "*",
        *(
            (2018, "bay", "chinook", 6, 1, 0, 1, 1),
            (2020, "strait", "chinook", 0, 0, 0, 0, 1),
        ),
    ),
    "stream_weekly_recoveries": (
        "week_start, fishery_id, fish, decoded, late",
        *((date(2018, 5, 28), "bay", 9, 6, 2), (date(2018, 5, 28), "strait", 1, 1, 0)),
    ),
    "stream_latest_recovery": (
        "recovery_id, year(create_datetime), entries WHERE recovery_id < 4",
        *((1, 2018, 1), (2, 2019, 2), (3, 2021, 1)),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("season"), **SEASON_TABLES)

    def run_job(name: str):
        columns, _, condition = EXPECTED[name][0].partition(" WHERE ")
        result_df = JOBS[name](spark, data_dir).filter(condition or "true")
        return collect_multiset(result_df.selectExpr(*columns.split(", ")))

    thread_pool = ThreadPoolExecutor(max_workers=4)
    yield {name: thread_pool.submit(run_job, name) for name in EXPECTED}
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == rows(*EXPECTED[name][1:])


def test_change_report_ignores_null_snout_counts_but_includes_null_factor_changes(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        expansion=[
            stratum("uncounted", expansion_factor_qty="5.00"),
            stratum("no-results", snout_count=3, expansion_factor_qty="5.00"),
            stratum("first-factor"),
            stratum("loses-factor", "blank", expansion_factor_qty="5.00"),
        ],
        recovery_fish=fish("uncounted"),
        pooled_expansion=[("blank",)],
    )
    assert collect_multiset(
        JOBS["change_report"](spark, data_dir), "expansion_id", "new_factor"
    ) == rows(("first-factor", "5.00"), ("loses-factor", None))
    snapshot_df = JOBS["after_snapshot"](spark, data_dir).filter("expansion_id > 'm'")
    assert collect_multiset(snapshot_df, "snout_count", "result_total") == rows(
        (None, 1), (3, None)
    )


def test_factor_input_errors_reports_reason_for_each_violation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        expansion=[
            stratum("both", "no-catch", awareness_qty="0.000"),
            stratum("unsampled", "zero-sample"),
            stratum("unknown-sample", "null-sample"),
            stratum("unflagged", "null-sample", pooled_data_indicator=False),
            stratum("voluntary", "no-catch", category_code=2),
        ],
        pooled_expansion=[
            ("no-catch", 1, 1, None, None, 5),
            ("zero-sample", 1, 1, 9, None, 0),
            ("null-sample", 1, 1, 9, None, None),
        ],
    )
    assert collect_multiset(JOBS["factor_input_errors"](spark, data_dir)) == rows(
        ("both", "no_catch_or_sample"),
        ("both", "awareness_with_pool"),
        ("unsampled", "no_catch_or_sample"),
        ("unflagged", "pool_without_flag"),
    )
