"""Test the formulas against exact ``Fraction`` arithmetic, which rounds half to even."""

from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from tagtally.functions.formulas import cast_adjustments, with_adjustments, with_factor

COUNTS = ("t1", "t2", "t3", "t4", "t7", "t8", "t9")
FACTOR_INPUTS = pa.schema(
    {
        "catch_count": pa.int64(),
        "tag_checked_count": pa.int64(),
        "awareness_qty": pa.decimal128(4, 3),
        **dict.fromkeys(("adj8", "adj3", "adj4"), pa.decimal128(7, 3)),
    }
)


def compute_adjustments(spark, totals: list[dict]) -> list[dict]:
    table = pa.Table.from_pylist([dict.fromkeys(COUNTS, 0) | row for row in totals])
    return with_adjustments(spark.createDataFrame(table)).toArrow().to_pylist()


def factors(spark, cases: list[tuple]) -> list[Decimal | None]:
    records = [
        dict(
            zip(
                FACTOR_INPUTS.names,
                (Decimal(v) if isinstance(v, str) else v for v in case),
            )
        )
        for case in cases
    ]
    input_df = spark.createDataFrame(pa.Table.from_pylist(records, FACTOR_INPUTS))
    return with_factor(input_df).toArrow()["factor"].to_pylist()


def compute_exact_factor(catch, sample, awareness, adj8, adj3, adj4) -> Fraction | None:
    effective_sample = sample + (catch - sample) * Fraction(awareness)
    if effective_sample == 0:
        return None
    raw_factor = (
        Fraction(adj8) * Fraction(adj3) * Fraction(adj4) * catch / effective_sample
    )
    return min(round(raw_factor, 2), 9999) if raw_factor > -10000 else None


def test_each_adjustment_uses_its_own_denominator(spark):
    (row,) = compute_adjustments(
        spark, [dict(t1=40, t2=20, t3=5, t4=10, t7=6, t8=17, t9=4)]
    )
    assert [str(row[name]) for name in ("adj8", "adj3", "adj4")] == [
        "1.200",
        "1.083",
        "1.200",
    ]


def test_adjustments_round_half_even_for_all_small_counts(spark):
    pairs = product(range(1, 60), [*range(1, 170), 400, 2000, 10**15])
    for row in compute_adjustments(
        spark, [{"t4": lost, "t1": read} for lost, read in pairs]
    ):
        assert row["adj4"] == round(1 + Fraction(row["t4"], row["t1"]), 3)


@pytest.mark.parametrize(
    ("lost", "read", "expected"),
    [
        (1, 16, "1.062"),
        (3, 16, "1.188"),
        (0, 5, "1.000"),
        (5, 0, "1.000"),
        (-5, -5, "1.000"),
        (9998, 1, "9999.000"),
        (9999, 1, "10000.000"),
        (2**63 - 1, 1, "9223372036854775808.000"),
    ],
)
def test_adjustment_edge_cases(spark, lost, read, expected):
    assert (
        str(compute_adjustments(spark, [{"t8": lost, "t1": read}])[0]["adj8"])
        == expected
    )


def test_overflowing_adjustment_is_used_in_factor_but_stored_as_null(spark):
    counts = spark.sql(
        """SELECT *, 0L AS t2, 0L AS t3, 0L AS t4, 0L AS t7, 0L AS t9, 0.000 AS awareness_qty
        FROM VALUES (1L, 20000L, 1L, 10L), (1L, 20000L, 1L, 200L), (1000L, 9998999L, 1L, 10L)
        AS counts(t1, t8, catch_count, tag_checked_count)"""
    )
    actual = cast_adjustments(with_factor(with_adjustments(counts))).collect()
    assert [(str(row.adj8), str(row.factor)) for row in actual] == [
        ("None", "2000.10"),
        ("None", "100.00"),
        ("9999.999", "1000.00"),
    ]


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ((100, 20, None, "1.1", "1.2", "1.5"), "9.90"),
        ((100, 20, "0.25", "1", "1", "1"), "2.50"),
        ((1, 1, None, "1.005", "1", "1"), "1.00"),
        ((1, 1, None, "1.015", "1", "1"), "1.02"),
        ((1005 * 10**15 + 1, 10**18, None, "1", "1", "1"), "1.01"),
        ((1015 * 10**15 - 1, 10**18, None, "1", "1", "1"), "1.01"),
        ((-1, 8, None, "1", "1", "1"), "-0.12"),
        ((12000, 1, None, "1", "1", "1"), "9999.00"),
        ((2**63 - 1, 1, None, "9999.999", "9999.999", "9999.999"), "9999.00"),
        ((None, 20, None, "1", "1", "1"), "None"),
        ((100, None, None, "1", "1", "1"), "None"),
        ((100, 0, None, "1", "1", "1"), "None"),
        ((-9999994, 1000, None, "1", "1", "1"), "-9999.99"),
        ((-9999995, 1000, None, "1", "1", "1"), "None"),
        ((-20000, 1, None, "1", "1", "1"), "None"),
    ],
)
def test_factor_edge_cases(spark, case, expected):
    assert str(factors(spark, [case])[0]) == expected


def test_factor_is_exact_with_frequent_rounding_ties(spark):
    choice = Random(3).choice
    counts = [*range(-4, 130), 200, 1000, 10**6, 10**18]
    adjustments = ["0", "0.5", "1", "1", "1", "1.005", "1.015", "1.125", "1.333", "2.5"]
    cases = [
        (
            choice(counts),
            choice([1, 2, 8, choice(counts)]),
            choice(["0", "0", "0.5", "0.071", "1", "2"]),
        )
        + (choice(adjustments), choice(adjustments), choice(adjustments))
        for _ in range(20_000)
    ]
    assert factors(spark, cases) == [compute_exact_factor(*case) for case in cases]
