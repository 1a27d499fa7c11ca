"""Counts of recovered fish.

The fish table is the largest and can be heavily skewed toward one stratum. It is therefore reduced
to one row per stratum, using partial aggregation, before it is joined to any growing table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tagtally.codes import CLIP_COLUMNS, COUNTED_TYPES, TYPE_COLUMNS
from tagtally.functions.coded import clip_status, aggregate_per_code
from tagtally.operators.joins import join_code_list

# SQL for a stratum's total fish count across the four clip classes.
MARKED_FISH = " + ".join(CLIP_COLUMNS.values())


def type_count_aggs() -> list[Column]:
    """Return the aggregates ``t1`` to ``t9``: the number of fish of each counted result type."""
    return aggregate_per_code("count(*)", "result_type_code", TYPE_COLUMNS)


def clip_count_aggs() -> list[Column]:
    """Return count aggregates for the four adipose clip classes, for use on ``with_mark`` output."""
    return aggregate_per_code("count(*)", "clip_status", CLIP_COLUMNS)


def with_mark(fish: DataFrame, mark_lut: DataFrame, how: str = "left") -> DataFrame:
    """Add each fish's ``mark_code`` and ``clip_status``."""
    marks = mark_lut.selectExpr("id AS external_mark_id", "code AS mark_code")
    marks = marks.withColumn("clip_status", clip_status("mark_code"))
    return join_code_list(fish, marks, "external_mark_id", how)


def aggregate_by_stratum(
    strata: DataFrame, df: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate ``df`` by stratum and left join it to ``strata``; numeric aggregates default to 0."""
    return with_totals(strata, df.groupBy("expansion_id").agg(*aggregates))


def with_totals(strata: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join precomputed aggregates to ``strata``, with the defaults of ``aggregate_by_stratum``."""
    return strata.join(totals, "expansion_id", "left").fillna(0, totals.columns[1:])


def count_types(strata: DataFrame, fish: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each stratum's id and ``extra_columns`` with its fish counts ``t1`` to ``t9``."""
    return aggregate_by_stratum(
        strata.select("expansion_id", *extra_columns), fish, type_count_aggs()
    )


def count_all_types(strata: DataFrame, fish: DataFrame) -> DataFrame:
    """Count fish per stratum and observed result type, and flag whether the type is ``counted``."""
    return (
        fish.groupBy("expansion_id", "result_type_code")
        .agg(expr("count(*) AS fish_count"))
        .join(strata, "expansion_id", "left_semi")
        .selectExpr("*", f"(result_type_code IN {COUNTED_TYPES}) IS TRUE AS counted")
    )


def count_clip_classes(
    strata: DataFrame, fish: DataFrame, mark_lut: DataFrame
) -> DataFrame:
    """Count each stratum's fish by adipose clip class, across all result types."""
    return aggregate_by_stratum(
        strata.select("expansion_id"), with_mark(fish, mark_lut), clip_count_aggs()
    )


def count_mark_codes(
    strata: DataFrame, fish: DataFrame, mark_lut: DataFrame
) -> DataFrame:
    """Count fish per stratum and mark code. A stratum without marked fish gets one row with count 0."""
    counts = (
        with_mark(fish, mark_lut, "inner")
        .groupBy("expansion_id", "mark_code")
        .agg(expr("count(*) AS fish_count"))
    )
    return strata.select("expansion_id").join(counts, "expansion_id", "left").fillna(0)
