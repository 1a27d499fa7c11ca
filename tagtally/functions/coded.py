"""Expressions for pivoting and unpivoting between one row per code and one column per code."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.codes import MARK_PATTERNS, TYPE_COLUMNS


def aggregate_per_code(
    agg_sql: str, code_col: str, columns: Mapping[int, str], default: str = "NULL"
) -> list[Column]:
    """Build a filtered SQL aggregate for each value of ``code_col`` listed in ``columns``.

    Unlike ``pivot``, this shares a single partial aggregation with any other aggregates.
    """
    return [
        F.expr(
            f"coalesce({agg_sql} FILTER (WHERE {code_col} = {code}), {default}) AS {name}"
        )
        for code, name in columns.items()
    ]


def value_for_code(code_col: str, columns: Mapping[int, str]) -> Column:
    """Select the column mapped to the row's ``code_col`` value, or null for an unmapped code."""
    branches = " ".join(f"WHEN {code} THEN {name}" for code, name in columns.items())
    return F.expr(f"CASE {code_col} {branches} END")


def unpivot_by_code(code_col: str, **mappings: Mapping[int, str]) -> Column:
    """Unpivot to one row per code, with an output column per keyword's code-to-column mapping."""
    codes = next(iter(mappings.values()))
    exprs = [
        expr
        for code in codes
        for expr in (f"{code}L", *(columns[code] for columns in mappings.values()))
    ]
    return F.expr(
        f"stack({len(codes)}, {', '.join(exprs)}) AS ({code_col}, {', '.join(mappings)})"
    )


def sum_counts_sql(result_types: Iterable[int]) -> str:
    """Return SQL that sums the count columns of the given result types."""
    return "(" + " + ".join(TYPE_COLUMNS[code] for code in result_types) + ")"


def clip_status(mark_code_col: str) -> Column:
    """Map a raw, unnormalized mark code to its adipose clip status, or null if none matches."""
    branches = " ".join(
        f"WHEN {mark_code_col} LIKE '{pattern}' THEN {status}"
        for status, pattern in MARK_PATTERNS.items()
    )
    return F.expr(f"CASE {branches} END")


def explode_reasons(df: DataFrame, key: str, **conditions: str) -> DataFrame:
    """Return a (``key``, ``reason``) row for each named SQL condition that an input row satisfies.

    Predicate pushdown would inline the expressions of the tested columns into a plain filter, which
    can make the generated code too large for the JIT. Using a generator blocks the pushdown.
    """
    exprs = ", ".join(
        f"if({predicate}, '{reason}', NULL)" for reason, predicate in conditions.items()
    )
    stacked_df = df.selectExpr(key, f"stack({len(conditions)}, {exprs}) AS reason")
    return stacked_df.filter("reason IS NOT NULL")
