"""Formulas for the tag-loss adjustments and the expansion factor.

Both are published and compared with stored values, so they are rounded half-even from the exact
quotient. ``bround`` is not sufficient: double arithmetic and Spark's decimal division have already
rounded its input, which can put the value on the wrong side of a tie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tagtally.codes import (
    ADJUSTMENT_COLUMNS,
    FACTOR_CAP,
    RETAINED_TYPES_BY_LOSS,
    TYPE_COLUMNS,
)
from tagtally.functions.coded import sum_counts_sql


def half_even_quotient(dividend: str, divisor: str) -> str:
    """Return SQL that divides non-negative integers and rounds half-even to an integer.

    Rounds half-up first, then subtracts 1 if a tie was rounded to an odd number.
    """
    half_up = f"(2 * {dividend} + {divisor}) div (2 * {divisor})"
    tie_rounded_to_odd = f"(2 * {dividend}) % (4 * {divisor}) = {divisor}"
    return f"({half_up} - if({tie_rounded_to_odd}, 1, 0))"


def loss_adjustment(loss_type: int) -> Column:
    """Compute ``1 + lost / retained`` to three decimals, or 1 if either count is not positive."""
    lost = TYPE_COLUMNS[loss_type]
    retained = sum_counts_sql(RETAINED_TYPES_BY_LOSS[loss_type])
    # Scale only the remainder to thousandths, so large loss counts cannot overflow.
    thousandths = half_even_quotient(f"1000 * ({lost} % {retained})", retained)
    adjustment = f"CAST({lost} div {retained} + int(1000 + {thousandths}) * 0.001 AS decimal(22, 3))"
    return expr(f"if({lost} <= 0 OR {retained} <= 0, 1, {adjustment})")


def with_adjustments(totals_df: DataFrame) -> DataFrame:
    """Add uncapped ``adj8``, ``adj3`` and ``adj4``, computed from the counts ``t1`` to ``t9``."""
    return totals_df.withColumns(
        {name: loss_adjustment(code) for code, name in ADJUSTMENT_COLUMNS.items()}
    )


def cast_adjustments(adjusted_df: DataFrame) -> DataFrame:
    """Cast the adjustment columns to their storage type. Values that overflow become null."""
    return adjusted_df.withColumns(
        {
            name: col(name).try_cast("decimal(7, 3)")
            for name in ADJUSTMENT_COLUMNS.values()
        }
    )


def with_factor(
    df: DataFrame,
    catch_col: str = "catch_count",
    sample_col: str = "tag_checked_count",
    uncapped: str | None = None,
) -> DataFrame:
    """Add ``factor``: ``adj8 * adj3 * adj4 * catch / (sample + (catch - sample) * awareness)``.

    The divisor is the part of the catch whose tags are observed: the sample, plus the fraction of
    the remainder that anglers return (``awareness_qty``, null treated as 0). The factor is rounded
    to two decimals and capped. It is null if the catch or sample is null, the divisor is zero, or a
    negative result overflows the storage type. If set, ``uncapped`` names an extra double column
    for the raw value.
    """
    awareness = "coalesce(awareness_qty, 0.000)"
    product = " * ".join(ADJUSTMENT_COLUMNS.values())
    staged_df = df.withColumn(
        "_seen", expr(f"{sample_col} * (1 - {awareness}) + {catch_col} * {awareness}")
    ).withColumn("_cents", expr(f"try_divide(100D * {product} * {catch_col}, _seen)"))

    # Double precision is enough for rounding except near a midpoint. There, exact arithmetic in
    # integer thousandths decides the rounding direction. It cannot overflow below the cap.
    dividend = " * ".join(
        [*map(_to_thousandths, ADJUSTMENT_COLUMNS.values()), catch_col]
    )
    midpoint_dividend = f"(10000 * floor(_cents) + 5000) * {_to_thousandths('_seen')}"
    direction = f"sign({dividend} - {midpoint_dividend}) * sign(_seen)"
    midpoint = "(floor(_cents) + 0.5D)"
    hundredths = f"rint(if(abs(_cents - {midpoint}) > 1e-6, _cents, {midpoint} + {direction} / 4))"
    factor = expr(f"""
        try_cast(CASE
            WHEN _cents >= {FACTOR_CAP} * 100 THEN {FACTOR_CAP}
            WHEN _cents > -1e6 THEN int({hundredths}) * 0.01
        END AS decimal(6, 2))""")
    if uncapped:
        staged_df = staged_df.withColumn(uncapped, expr("_cents / 100"))
    return staged_df.withColumn("factor", factor).drop("_seen", "_cents")


def _to_thousandths(value: str) -> str:
    return f"CAST({value} * 1000 AS decimal(28, 0))"
