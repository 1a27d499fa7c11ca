"""Data quality checks: duplicate keys, referential integrity, count mismatches and invalid values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtally.codes import DECODED, MAX_FISH_LENGTH_CM, SCOPE, TYPE_COLUMNS
from tagtally.functions.coded import explode_reasons
from tagtally.functions.stamps import utc_date
from tagtally.operators.counts import aggregate_by_stratum, type_count_aggs
from tagtally.operators.factors import IS_SAMPLED
from tagtally.operators.joins import join_code_list, join_parent
from tagtally.operators.marks import marked_fish
from tagtally.operators.results import STORED_TYPE_COLUMNS, with_stored_counts
from tagtally.sources.schemas import TABLE_RELATIONSHIPS, MERGE_KEYS


def repeated_keys(table: str, rows: DataFrame) -> DataFrame:
    """Return a table's duplicate merge keys with their row counts."""
    parent_column, code_column = MERGE_KEYS[table]
    return (
        rows.groupBy(parent_column, code_column)
        .count()
        .filter("count > 1")
        .selectExpr(
            f"'{table}' AS table_name",
            f"{parent_column} AS parent_id",
            f"bigint({code_column}) AS code",
            "count AS row_count",
        )
    )


def find_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values missing from their parent table, with the referencing row counts.

    All references to a parent are counted in a single aggregation, so each parent is joined once,
    against one row per id.
    """
    orphan_dfs = []
    for parent, (foreign_key, children) in TABLE_RELATIONSHIPS.items():
        references = [
            tables[child].selectExpr(f"{foreign_key} AS id", f"'{child}' AS child")
            for child in children
        ]
        child_counts_sql = ", ".join(
            f"'{child}', count_if(child = '{child}')" for child in children
        )
        orphan_dfs.append(
            reduce(DataFrame.unionByName, references)
            .filter("id IS NOT NULL")
            .groupBy("id")
            .agg(expr(f"map({child_counts_sql}) AS uses"))
            .join(tables[parent].select("id"), "id", "left_anti")
            .selectExpr("id", "explode(uses) AS (table_name, row_count)")
            .filter("row_count > 0")
            .selectExpr(
                "table_name",
                f"'{foreign_key}' AS column_name",
                "id AS missing_id",
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, orphan_dfs)


def find_unreconciled_strata(
    strata: DataFrame,
    fish: DataFrame,
    results: DataFrame,
    tags: DataFrame,
    marks: DataFrame,
) -> DataFrame:
    """Return strata whose fish count, snout count, and stored result and mark totals are not all equal."""
    counts = strata.select("expansion_id", "run_year", "snout_count")
    counts = aggregate_by_stratum(counts, fish, [expr("count(*) AS fish_rows")])
    counts = aggregate_by_stratum(
        counts, results, [expr("sum(recovery_count) AS result_total")]
    )
    mark_totals = marked_fish(tags, marks).withColumnRenamed(
        "marked_fish", "mark_total"
    )
    count_columns = ("fish_rows", "snout_count", "result_total", "mark_total")
    columns_sql = ", ".join(count_columns)
    return (
        counts.join(mark_totals, "expansion_id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "expansion_id",
            "run_year",
            *count_columns,
            f"greatest({columns_sql}) - least({columns_sql}) AS spread",
        )
        .filter("spread > 0")
    )


def find_stale_scopes(
    strata: DataFrame, fish: DataFrame, results: DataFrame
) -> DataFrame:
    """Return scopes whose stored counts differ from a recount, with the total absolute difference."""
    recount = aggregate_by_stratum(
        strata.select("expansion_id", *SCOPE),
        fish,
        [*type_count_aggs(), expr("max(create_datetime) AS last_entry")],
    )
    abs_diff_sql = " + ".join(
        f"abs({name} - {STORED_TYPE_COLUMNS[code]})"
        for code, name in TYPE_COLUMNS.items()
    )
    return (
        with_stored_counts(recount, results)
        .withColumn("gap", expr(abs_diff_sql))
        .groupBy(*SCOPE)
        .agg(
            expr("count(*) AS strata"),
            expr("count_if(gap > 0) AS stale_strata"),
            expr("sum(gap) AS total_gap"),
            expr("max(last_entry) AS last_entry"),
        )
        .filter("stale_strata > 0")
    )


def find_implausible_strata(strata: DataFrame) -> DataFrame:
    """Validate the entered values and return one row per stratum id and failed check."""
    return explode_reasons(
        strata,
        "expansion_id",
        negative_count="least(catch_count, tag_checked_count, mark_checked_count) < 0",
        sample_above_catch="catch_count >= 0 AND tag_checked_count > catch_count",
        snouts_above_sample=f"{IS_SAMPLED} AND snout_count > tag_checked_count",
        awareness_out_of_range="awareness_qty NOT BETWEEN 0 AND 1",
        untidy_place=_is_unnormalized("expansion_location_code"),
    )


def find_implausible_fish(fish: DataFrame) -> DataFrame:
    """Return one row per fish entry and failed check, with the entry's ``recovery_id``."""
    return explode_reasons(
        fish,
        "recovery_id",
        length_out_of_range=f"fork_length_cm NOT BETWEEN 1 AND {MAX_FISH_LENGTH_CM}",
        recovered_after_entry=f"recovery_date > {utc_date('create_datetime')}",
        decoded_without_code=f"result_type_code = {DECODED} AND coalesce(tag_code, '') = ''",
        untidy_tag_code=_is_unnormalized("tag_code"),
    )


def _is_unnormalized(column: str) -> str:
    """Return a SQL predicate for padded or lowercase codes, which the jobs treat as distinct codes."""
    return f"{column} <> trim({column}) OR {column} RLIKE '[a-z]'"


def validate_fish(
    fish: DataFrame, strata: DataFrame, result_type_lut: DataFrame, mark_lut: DataFrame
) -> DataFrame:
    """Add the stratum's ``run_year`` and an ``outcome`` to each fish: 'ok' or its first failed check."""
    known_types = result_type_lut.selectExpr(
        "code AS result_type_code", "true AS type_known"
    )
    known_marks = mark_lut.selectExpr("id AS external_mark_id", "true AS mark_known")
    joined = join_parent(
        fish, strata.select("expansion_id", "run_year"), "expansion_id", "left"
    )
    joined = join_code_list(joined, known_types, "result_type_code")
    joined = join_code_list(joined, known_marks, "external_mark_id")
    return joined.selectExpr(
        *fish.columns,
        "run_year",
        """CASE
            WHEN expansion_id IS NULL THEN 'no_stratum'
            WHEN run_year IS NULL THEN 'unknown_stratum'
            WHEN result_type_code IS NULL THEN 'no_result'
            WHEN type_known IS NULL THEN 'unknown_result'
            WHEN external_mark_id IS NOT NULL AND mark_known IS NULL THEN 'unknown_mark'
            ELSE 'ok'
        END AS outcome""",
    )
