"""Detection of stored rows that make counts wrong or ambiguous, but that no merge removes.

A row is deleted with the first ``reason`` that applies: 'orphan' (its parent is missing),
'with_tag' (a mark whose tag is deleted), 'unusable' (an invalid adjustment) or 'repeated' (a
higher-ranked row has the same parent and code).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from tagtally.operators.adjustments import STORED_ERROR_REASON
from tagtally.operators.joins import join_ids, join_parent
from tagtally.sources.schemas import MERGE_KEYS, SCHEMAS, UPDATED_COLUMNS


def screen(table: str, rows: DataFrame, parents: DataFrame) -> DataFrame:
    """Validate each row, adding its delete ``reason``, if any, and for marks the ``expansion_id``.

    For marks, ``parents`` is the tag ledger. Result rows have no id, so they get a surrogate key,
    ``serial``, to distinguish duplicates; it is stable only once the rows are materialized.
    """
    parent_key, _ = MERGE_KEYS[table]
    parent_exprs = [f"id AS {parent_key}", "true AS has_parent"]
    error_case = ""
    if table == "checked_mark":
        parent_exprs += ["expansion_id", "action AS tag_action"]
        error_case = "WHEN tag_action = 'delete' THEN 'with_tag'"
    elif "adjustment_qty" in rows.columns:
        error_case = f"WHEN ({STORED_ERROR_REASON}) IS NOT NULL THEN 'unusable'"
    validated = (
        join_ids(rows, parents.selectExpr(*parent_exprs), parent_key, "left")
        .withColumn(
            "reason",
            expr(f"CASE WHEN has_parent IS NULL THEN 'orphan' {error_case} END"),
        )
        .drop("has_parent", "tag_action")
    )
    if "id" in rows.columns:
        return validated
    return validated.withColumn("serial", monotonically_increasing_id())


def resolve_duplicates(table: str, validated: DataFrame) -> DataFrame:
    """Return the row id to retain, as ``kept``, for each parent and code with multiple valid rows.

    Rows are ranked by value descending with nulls last, then by id ascending. Partial aggregation
    runs before the shuffle, so a heavily duplicated key doesn't overload a single task.
    """
    value = _value_column(table)
    sort_key = struct(value.isNull(), -value, col(_id_column_name(table)).alias("kept"))
    return (
        validated.filter("reason IS NULL")
        .groupBy(*MERGE_KEYS[table])
        .agg(F.min(sort_key).alias("best"), count("*").alias("rivals"))
        .filter("rivals > 1")
        .select(*MERGE_KEYS[table], "best.kept")
    )


def build_repair_ledger(
    table: str, validated: DataFrame, retained_ids: DataFrame
) -> DataFrame:
    """Build a table's repair ledger, with the ``reason`` for each delete."""
    duplicate_reason = f"if(kept <> {_id_column_name(table)}, 'repeated', NULL)"
    return (
        join_parent(validated, retained_ids, MERGE_KEYS[table], "left")
        .withColumn("reason", expr(f"coalesce(reason, {duplicate_reason})"))
        .withColumn("action", expr("if(reason IS NULL, 'keep', 'delete')"))
        .drop("kept", "serial")
    )


def normalize_removed_rows(table: str, removed: DataFrame) -> DataFrame:
    """Project a table's removed rows onto a schema common to all five tables."""
    parent_key, code = MERGE_KEYS[table]
    return removed.select(
        lit(table).alias("table_name"),
        expr("id" if "id" in removed.columns else "string(NULL)").alias("row_id"),
        col(parent_key).alias("parent_id"),
        col(code).cast("long").alias("code"),
        _value_column(table).alias("value"),
        "reason",
    )


def _id_column_name(table: str) -> str:
    return "id" if "id" in SCHEMAS[table].names else "serial"


def _value_column(table: str) -> Column:
    (name,) = UPDATED_COLUMNS[table] or ["NULL"]
    return expr(name).cast("decimal(22, 3)")
