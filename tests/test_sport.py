"""Tests for the sport fishery jobs, using scopes small enough to verify by hand."""

import pytest

from tagtally.plans import merges, sport
from tagtally.sources.tables import Tables
from tests.support import (
    STAMP,
    collect_multiset,
    get_file_mtimes,
    rows,
    stratum,
    write_tables,
)


def voluntary(name: str, **columns) -> dict:
    return stratum(
        name, category_code=2, catch_count=None, tag_checked_count=None, **columns
    )


def test_awareness_uses_narrowest_basis_with_sufficient_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[
            stratum("sampled"),
            voluntary("handed-in", time_period_number=2),
            stratum("pooled", "pool"),
            stratum("thin", run_year=2019),
            voluntary("thin-returns", run_year=2019),
            stratum("no-returns", run_year=2020),
            voluntary("other-species", species_id="coho"),
            stratum("troll", fishery_id="strait", awareness_qty="0.900"),
        ],
        expansion_result=[
            ("sampled", 1, 4),
            ("sampled", 3, 1),
            ("sampled", 2, 5),
            ("sampled", 8, 10),
            ("handed-in", 1, 10),
            ("pooled", 1, 50),
            ("thin", 1, 2),
            ("thin-returns", 1, 8),
            ("no-returns", 1, 50),
        ],
    )
    awareness_df = sport.awareness_factors(spark, data_dir, f"{tmp_path}/out")
    assert collect_multiset(
        awareness_df, "expansion_id", "basis", "expected_tags", "awareness_qty"
    ) == rows(
        ("sampled", "scope", "40.000", "0.250"),
        ("handed-in", "scope", "40.000", "0.250"),
        ("thin", "fishery", "48.000", "0.375"),
        ("thin-returns", "fishery", "48.000", "0.375"),
        ("no-returns", None, None, None),
        ("other-species", None, None, None),
    )
    stored_df = Tables(spark, f"{tmp_path}/out")["expansion"].select(
        "id", "awareness_qty"
    )
    assert collect_multiset(stored_df.dropna()) == rows(
        ("sampled", "0.250"),
        ("handed-in", "0.250"),
        ("thin", "0.375"),
        ("thin-returns", "0.375"),
        ("troll", "0.900"),
    )
    filtered_df = sport.awareness_factors(spark, data_dir, fishery_codes=["11"])
    assert collect_multiset(filtered_df, "expansion_id") == rows(("troll",))


def test_adjustments_include_companion_results(spark, tmp_path):
    awareness = {"awareness_qty": "0.300"}
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[
            stratum("sampled", **awareness),
            voluntary("first", **awareness),
            voluntary("second"),
            stratum("placeless", expansion_location_code=None, **awareness),
            voluntary("also-placeless", expansion_location_code=None),
        ],
        expansion_result=[
            ("sampled", 1, 2),
            ("sampled", 8, 2),
            ("first", 1, 2),
            ("second", 1, 4),
            ("placeless", 8, 1),
            ("also-placeless", 1, 1),
        ],
        expansion_adjustment=[("x", "sampled", 8, "2.000")],
    )
    adjustments_df = sport.companion_sport_adjustments(
        spark, data_dir, f"{tmp_path}/out", stamp=STAMP
    )
    assert collect_multiset(
        adjustments_df, "expansion_id", "companions", "adj8", "stored_adj8"
    ) == rows(
        ("sampled", 2, "1.250", "2.000"),
        ("first", 1, "1.500", None),
        ("placeless", 0, "1.000", None),
    )
    stored_df = Tables(spark, f"{tmp_path}/out")["expansion_adjustment"]
    assert collect_multiset(stored_df.drop("id")) == rows(
        ("sampled", 8, "1.250"), ("first", 8, "1.500")
    )


def test_factor_for_strata_without_catch_depends_on_basis(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        expansion=[
            stratum("aware", awareness_qty="0.250"),
            voluntary("beside-aware"),
            stratum("unaware", run_year=2019),
            voluntary("beside-unaware", run_year=2019, awareness_qty="0.500"),
            voluntary("alone", run_year=2020, awareness_qty="0.400"),
            stratum("catchless", catch_count=None),
            stratum("pooled", "p", catch_count=None),
        ],
        expansion_adjustment=[
            ("x", "beside-aware", 3, "2.000"),
            ("y", "catchless", 8, "1.500"),
        ],
    )
    factors_df = sport.voluntary_sport_factors(spark, data_dir, f"{tmp_path}/out")
    assert collect_multiset(factors_df, "expansion_id", "basis", "factor") == rows(
        ("beside-aware", "scope", "5.00"),
        ("beside-unaware", "covered", "0.00"),
        ("alone", "awareness", "2.50"),
        ("catchless", "observed", "1.50"),
    )
    stored_df = Tables(spark, f"{tmp_path}/out")["expansion"].select(
        "id", "expansion_factor_qty"
    )
    assert collect_multiset(stored_df.dropna()) == collect_multiset(
        factors_df, "expansion_id", "factor"
    )


def test_chained_jobs_do_not_double_count_fish(spark, tmp_path):
    # Per scope: its strata with their decoded counts, and the tagged total its sample implies.
    cases_by_year = {
        2011: ([(stratum, 10, {}), (voluntary, 10, {})], 50),
        2012: ([(stratum, 10, {}), (voluntary, 10, {"time_period_number": 2})], 50),
        2013: (
            [(stratum, 10, {}), (stratum, 7, {"catch_count": 20}), (voluntary, 10, {})],
            57,
        ),
        2014: ([(stratum, 1, {}), (voluntary, 1, {"time_period_number": 2})], 5),
        2015: ([(stratum, 10, {})], 50),
    }
    strata, decoded_counts = [], {}
    for year, (stratum_specs, _) in cases_by_year.items():
        for make_stratum, count, columns in stratum_specs:
            strata.append(make_stratum(f"s{len(strata)}", run_year=year, **columns))
            decoded_counts[strata[-1]["id"]] = count
    results = [(stratum_id, 1, count) for stratum_id, count in decoded_counts.items()]
    data_dir = write_tables(tmp_path / "in", expansion=strata, expansion_result=results)

    awareness_df = sport.awareness_factors(spark, data_dir, f"{tmp_path}/1")
    assert set(
        collect_multiset(awareness_df.filter("basis = 'fishery'"), "run_year")
    ) == {(2014,)}
    sport.companion_sport_adjustments(
        spark, f"{tmp_path}/1", f"{tmp_path}/2", stamp=STAMP
    )
    merges.factor_update(spark, f"{tmp_path}/2", f"{tmp_path}/3")
    sport.voluntary_sport_factors(spark, f"{tmp_path}/3", f"{tmp_path}/4")
    estimates = dict.fromkeys(cases_by_year, 0)
    for row in Tables(spark, f"{tmp_path}/4")["expansion"].collect():
        estimates[row.run_year] += decoded_counts[row.id] * row.expansion_factor_qty
    assert estimates == {
        year: expected for year, (_, expected) in cases_by_year.items()
    }


@pytest.mark.parametrize("period", [1, 2], ids=["companions", "apart"])
def test_sport_run_assigns_same_factor_to_sampled_and_voluntary_strata(
    spark, tmp_path, period
):
    data_dir = write_tables(
        tmp_path,
        sport_expansion=[stratum(1), voluntary(2, time_period_number=period)],
        sport_result=[(1, 1, 10), (2, 1, 10)],
    )
    assert collect_multiset(sport.sport_run(spark, data_dir)) == rows(
        (1, 1, "0.250", "2.50", None, None, None),
        (2, 2, "0.250", "2.50", None, None, None),
    )


def test_sport_run_reports_changes_and_is_idempotent(spark, unruly_dir, tmp_path):
    input_mtimes = get_file_mtimes(unruly_dir)
    first_run_df = sport.sport_run(spark, unruly_dir, f"{tmp_path}/1")
    assert collect_multiset(
        sport.sport_run(spark, f"{tmp_path}/1", f"{tmp_path}/2")
    ) == collect_multiset(first_run_df)
    assert get_file_mtimes(unruly_dir) == input_mtimes
    assert spark.read.parquet(f"{tmp_path}/2/reports/changes").isEmpty()

    before = Tables(spark, unruly_dir)
    after = Tables(spark, f"{tmp_path}/1")
    assert set(collect_multiset(after["sport_adjustment"], "id").values()) == {1}
    changed_df = after["sport_expansion"].subtract(before["sport_expansion"])
    assert set(collect_multiset(changed_df, "fishery_id", "pooled_expansion_id")) == {
        ("bay", None)
    }
    change_report_df = spark.read.parquet(f"{tmp_path}/1/reports/changes")
    assert collect_multiset(changed_df, "id") <= collect_multiset(
        change_report_df, "expansion_id"
    )
    findings_df = spark.read.parquet(f"{tmp_path}/1/reports/findings")
    assert ("derived_too_large",) in collect_multiset(findings_df, "reason")
