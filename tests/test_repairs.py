"""Test stored table repair against hand-written examples and its invariants."""

from collections import Counter

import pytest

from tagtally.operators import joins, repairs
from tagtally.plans import checks
from tagtally.plans.repairs import stored_table_repair
from tagtally.sources.schemas import MERGE_KEYS
from tagtally.sources.tables import Tables
from tests.support import (
    collect_multiset,
    get_file_mtimes,
    get_executed_plan,
    rows,
    stratum,
    write_tables,
)

MIN_LONG = -(2**63)


def test_rows_are_quarantined_with_first_matching_reason(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        expansion=[stratum("a")],
        pooled_expansion=[("p",)],
        expansion_result=[
            *[("a", 1, 4)] * 3,
            ("a", 2, None),
            ("a", 2, MIN_LONG),
            ("a ", 1, 9),
        ],
        checked_tag=[("t2", "a", 1), ("t1", "a", 1), ("t3", "a", 2), ("t4", "gone", 1)],
        checked_mark=[
            ("m1", "t1", 1, 3),
            ("m2", "t1", 1, 5),
            ("m3", "t2", 1, 9),
            ("m4", "t9", 1, 1),
        ],
        expansion_adjustment=[
            ("e2", "a", 3, "1.500"),
            ("e1", "a", 3, "1.500"),
            ("e3", "a", 4, "1.000"),
            ("e4", "gone", 5, None),
        ],
        pooled_adjustment=[
            ("p1", "p", 5, "2.000"),
            ("p2", "p", 8, None),
            ("p3", "p", 8, "1.001"),
        ],
    )
    assert collect_multiset(stored_table_repair(spark, data_dir)) == rows(
        *[("expansion_result", None, "a", 1, "4.000", "repeated")] * 2,
        ("expansion_result", None, "a", 2, None, "repeated"),
        ("expansion_result", None, "a ", 1, "9.000", "orphan"),
        ("checked_tag", "t2", "a", 1, None, "repeated"),
        ("checked_tag", "t4", "gone", 1, None, "orphan"),
        ("checked_mark", "m1", "t1", 1, "3.000", "repeated"),
        ("checked_mark", "m3", "t2", 1, "9.000", "with_tag"),
        ("checked_mark", "m4", "t9", 1, "1.000", "orphan"),
        ("expansion_adjustment", "e2", "a", 3, "1.500", "repeated"),
        ("expansion_adjustment", "e3", "a", 4, "1.000", "unusable"),
        ("expansion_adjustment", "e4", "gone", 5, None, "orphan"),
        ("pooled_adjustment", "p1", "p", 5, "2.000", "unusable"),
        ("pooled_adjustment", "p2", "p", 8, None, "unusable"),
    )


def test_repair_is_lossless_and_idempotent(spark, unruly_dir, tmp_path):
    input_mtimes = get_file_mtimes(unruly_dir)
    output_dir = str(tmp_path)
    reasons = {
        row.reason
        for row in stored_table_repair(spark, unruly_dir, output_dir).collect()
    }
    assert reasons == {"orphan", "with_tag", "unusable", "repeated"}
    assert get_file_mtimes(unruly_dir) == input_mtimes
    for table in MERGE_KEYS:
        quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/{table}").drop(
            "reason"
        )
        repaired_df, input_df = (
            Tables(spark, data_dir)[table] for data_dir in (output_dir, unruly_dir)
        )
        assert collect_multiset(repaired_df) + collect_multiset(
            quarantined_df
        ) == collect_multiset(input_df)
    for job in (
        checks.repeated_key_errors,
        checks.adjustment_errors,
        stored_table_repair,
    ):
        assert collect_multiset(job(spark, output_dir)) == Counter()


@pytest.fixture
def many_strata(spark, tmp_path) -> Tables:
    """Return tables whose strata exceed the broadcast threshold.

    Spark's size estimate for the id column alone is still below the threshold.
    """
    data_dir = write_tables(
        tmp_path,
        expansion=[stratum(f"s{n}") for n in range(2000)],
        expansion_result=[
            *(("s0", code, code) for code in range(5000)),
            ("gone", 1, 2),
        ],
        checked_tag=[("t1", "s1", 1), ("t2", "gone", 1)],
        expansion_adjustment=[("e1", "s2", 3, "1.500"), ("e2", None, 3, "1.500")],
    )
    tables = Tables(spark.newSession(), data_dir)
    broadcast_threshold = joins.input_bytes(tables["expansion"]) // 2
    tables.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    assert joins.estimated_bytes(tables["expansion"].select("id")) < broadcast_threshold
    return tables


def test_large_table_ids_are_not_broadcast(many_strata, written_plans):
    assert collect_multiset(
        stored_table_repair(many_strata.spark, many_strata.root.path)
    ) == rows(
        ("expansion_result", None, "gone", 1, "2.000", "orphan"),
        ("checked_tag", "t2", "gone", 1, None, "orphan"),
        ("expansion_adjustment", "e2", None, 3, "1.500", "orphan"),
    )
    strata_plans = [plan for plan in written_plans if "/expansion.parquet" in plan]
    assert ["Broadcast" in plan for plan in strata_plans] == [False] * 3


def test_skewed_stratum_join_is_salted(many_strata):
    table = "expansion_result"
    assert "_salt" in get_executed_plan(
        repairs.screen(table, many_strata[table], many_strata["expansion"])
    )
