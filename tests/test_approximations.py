"""Check approximate aggregates and the bootstrap against exact results, within error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tagtally.functions.formulas_sql import ENTRY_DATE
from tagtally.operators.estimates import approx_count_distinct_tags
from tagtally.plans import estimates, monitoring
from tagtally.plans.estimates_sql import DECODED_FISH
from tests.support import collect_multiset, run_sql


@pytest.fixture(params=["sample_dir", "unruly_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_sql_rows(df, data_dir: str, sql: str, key_size: int) -> list[tuple]:
    """Pair each DataFrame row with its SQL values, matching on the first ``key_size`` columns."""
    expected = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    expected_by_key = {row[:key_size]: row[key_size:] for row in expected}
    actual = df.collect()
    assert (
        len(actual) == len(expected_by_key)
        and {row[:key_size] for row in actual} == expected_by_key.keys()
    )
    return [(row, *expected_by_key[row[:key_size]]) for row in actual]


def assert_quantile(value, sorted_values: list, q: float) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= q * len(sorted_values) <= max_rank + tolerance
    )


def test_distinct_tags(spark, data_dir):
    sql = f"""
        SELECT fishery_id, run_year, count(*), count(DISTINCT tag_code) FROM {DECODED_FISH}
        WHERE tag_code <> '' GROUP BY fishery_id, ROLLUP (run_year)"""
    result = estimates.approx_distinct_tags(spark, data_dir)
    for row, observed, distinct_count in pair_with_sql_rows(result, data_dir, sql, 2):
        assert row.observed == observed
        assert abs(row.distinct_tags - distinct_count) <= max(2, 0.05 * distinct_count)


def test_large_distinct_counts_ignore_duplicates_and_row_order(spark):
    strata = spark.range(4).selectExpr(
        "string(id) AS expansion_id",
        "string(id % 3) AS fishery_id",
        "int(id) AS run_year",
    )
    fish = spark.range(60_000, numPartitions=1).selectExpr(
        "string(id % 4) AS expansion_id",
        "1L AS result_type_code",
        "hex(id) AS tag_code",
    )
    baseline, with_duplicates = (
        collect_multiset(approx_count_distinct_tags(df, strata).drop("observed"))
        for df in (fish, fish.union(fish).repartition(5))
    )
    assert baseline == with_duplicates
    for fishery, run_year, approx_count in baseline:
        exact_count = 30_000 if (fishery, run_year) == ("0", None) else 15_000
        assert approx_count == pytest.approx(exact_count, rel=0.05)


def test_entry_lag(shuffling_spark, data_dir):
    sql = f"""
        SELECT run_year, sample_agency_code, list_sort(list({ENTRY_DATE} - recovery_date))
        FROM recovery_fish JOIN expansion ON id = expansion_id
        WHERE recovery_date IS NOT NULL GROUP BY ALL"""
    result = monitoring.approx_entry_lag(shuffling_spark, data_dir)
    for row, lags in pair_with_sql_rows(result, data_dir, sql, 2):
        assert row.fish == len(lags)
        for value, q in (
            (row.p50_days, 0.5),
            (row.p90_days, 0.9),
            (row.p99_days, 0.99),
        ):
            assert_quantile(value, lags, q)


def test_factor_quantiles(spark, data_dir):
    sql = """
        SELECT fishery_id, species_id, list_sort(list(expansion_factor_qty)) FROM expansion
        WHERE category_code = 1 AND expansion_factor_qty IS NOT NULL GROUP BY ALL"""
    result = monitoring.approx_factor_quantiles(spark, data_dir)
    for row, factors in pair_with_sql_rows(result, data_dir, sql, 2):
        assert (row.strata, row.capped) == (
            len(factors),
            sum(f >= 9999 for f in factors),
        )
        for value, q in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_quantile(value, factors, q)


def test_bootstrap_matches_analytic_poisson_standard_error(spark, data_dir):
    sql = f"""
        SELECT run_year, fishery_id, species_id, count(*), sum(factor), sqrt(sum(factor * factor))
        FROM {DECODED_FISH} WHERE factor > 0 GROUP BY ALL"""
    result = estimates.tag_estimate_bootstrap(spark, data_dir)
    for row, observed, estimated, std_error in pair_with_sql_rows(
        result, data_dir, sql, 3
    ):
        assert (row.observed, row.estimated) == (observed, estimated)
        assert row.std_error == pytest.approx(std_error, rel=0.2)
        assert (
            row.low >= 0
            and 0.5 * std_error <= float(estimated) - row.low <= 3 * std_error
        )
        assert std_error <= row.high - float(estimated) <= 4 * std_error


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, unruly_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    baseline = collect_multiset(
        estimates.tag_estimate_bootstrap(spark, unruly_dir, seed=5)
    )
    assert (
        collect_multiset(
            estimates.tag_estimate_bootstrap(other_session, unruly_dir, seed=5)
        )
        == baseline
    )
    assert (
        collect_multiset(estimates.tag_estimate_bootstrap(spark, unruly_dir, seed=6))
        != baseline
    )
