"""Adjustments for missing snouts, lost tags and unreadable tags.

Adjustments are stored at two levels, pools and unpooled strata, under nearly the same rules. A
unit is either a pool or an unpooled stratum.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tagtally.codes import (
    ADJUSTED_CATEGORIES,
    ADJUSTMENT_COLUMNS,
    RETAINED_TYPES_BY_LOSS,
    TYPE_COLUMNS,
)
from tagtally.functions.coded import (
    aggregate_per_code,
    explode_reasons,
    unpivot_by_code,
    sum_counts_sql,
)
from tagtally.functions.formulas import cast_adjustments, with_adjustments
from tagtally.functions.stamps import RunStamp
from tagtally.operators.joins import join_parent
from tagtally.operators.ledgers import match_cells
from tagtally.operators.results import ADJUSTED_ALONE

_HAS_POOL_ID = "pooled_expansion_id IS NOT NULL"
_NO_LOSSES = f"{sum_counts_sql(RETAINED_TYPES_BY_LOSS)} = 0"

# SQL for the error reason of a stored adjustment that no merge would write; null if it is valid.
STORED_ERROR_REASON = f"""CASE
    WHEN result_type_code NOT IN {tuple(RETAINED_TYPES_BY_LOSS)} THEN 'other_type'
    WHEN adjustment_qty IS NULL THEN 'no_value'
    WHEN adjustment_qty < 1 THEN 'below_one'
    WHEN adjustment_qty = 1 THEN 'equal_one'
END"""

# SQL predicate for each error in a unit's derived adjustments. Values that overflow are null.
_DERIVED_ERROR_RULES = {
    "derived_below_one": f"least({', '.join(ADJUSTMENT_COLUMNS.values())}) < 1",
    "derived_too_large": " OR ".join(
        f"{name} IS NULL" for name in ADJUSTMENT_COLUMNS.values()
    ),
    "incomplete_pool": "cause = 'incomplete_pool'",
}


def pool_units(totals: DataFrame) -> DataFrame:
    """Sum the results of all member strata for each pool with at least one adjusted stratum.

    ``totals`` comes from ``stratum_totals``. A pool is ``incomplete`` if a member has no results.
    """
    return (
        totals.filter(_HAS_POOL_ID)
        .groupBy("pooled_expansion_id")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in TYPE_COLUMNS.values()),
            expr("bool_or(has_results) AS has_results"),
            expr("bool_or(NOT has_results) AS incomplete"),
            expr(f"bool_or(category_code IN {ADJUSTED_CATEGORIES}) AS adjusted"),
        )
        .filter("adjusted")
        .drop("adjusted")
    )


def stratum_units(totals: DataFrame) -> DataFrame:
    """Return the individually adjusted strata, in the same layout as ``pool_units``."""
    return totals.filter(ADJUSTED_ALONE).selectExpr(
        "expansion_id", *TYPE_COLUMNS.values(), "has_results", "false AS incomplete"
    )


@dataclass(frozen=True)
class AdjustmentLevel:
    """Configuration of an adjustment level, either pool or stratum.

    ``key`` is the unit's id column, ``strata`` is a SQL predicate for the strata that can belong to
    a unit, and ``units`` builds the units from those strata's totals.
    """

    name: str
    table: str
    key: str
    strata: str
    units: Callable[[DataFrame], DataFrame]


POOL = AdjustmentLevel(
    "pool", "pooled_adjustment", "pooled_expansion_id", _HAS_POOL_ID, pool_units
)
STRATUM = AdjustmentLevel(
    "stratum", "expansion_adjustment", "expansion_id", ADJUSTED_ALONE, stratum_units
)


def derive_adjustments(level: AdjustmentLevel, totals: DataFrame) -> DataFrame:
    """Return the counts and adjustments of each unit with results; adjustments are null on overflow."""
    units = level.units(totals).filter("has_results")
    return cast_adjustments(
        with_adjustments(units.select(level.key, *TYPE_COLUMNS.values()))
    )


def merge_adjustments(
    level: AdjustmentLevel, stored: DataFrame, totals: DataFrame, stamp: RunStamp | None
) -> DataFrame:
    """Build the merge ledger for a level's adjustment table.

    Only values above 1 are inserted. Stored values above 1 are updated, or deleted if the new value
    is 1; values of 1 or less were entered manually and are kept. All rows of a unit without losses
    are deleted, and an incomplete pool's rows are deleted and rewritten. A stratum without results
    is left unchanged, and a new value that overflows causes no insert or update. Without a stamp,
    inserted rows have no id yet. Errors in a unit's new values are flagged on one of its rows, with
    a null action if necessary, so ``find_derived_errors`` does not have to recompute them.
    """
    units = level.units(totals).filter("has_results OR incomplete")
    targets = cast_adjustments(with_adjustments(units)).selectExpr(
        level.key,
        *ADJUSTMENT_COLUMNS.values(),
        f"if(incomplete, 'incomplete_pool', if({_NO_LOSSES}, 'no_losses', 'new_value')) AS cause",
    )
    merge_key = (level.key, "result_type_code")
    is_cleared = "cause <> 'new_value'"
    cells = match_cells(
        stored, targets, *merge_key, ADJUSTMENT_COLUMNS, "adjustment_qty IS NOT NULL"
    )
    # After a unit's rows are deleted, new values are inserted for a pool but not for a stratum.
    can_insert = (
        f"{is_cleared} OR NOT is_filled"
        if level is POOL
        else f"NOT ({is_cleared} OR is_filled)"
    )
    action = f"""CASE
        WHEN NOT is_stored THEN if(target > 1 AND ({can_insert}), 'insert', NULL)
        WHEN {is_cleared} OR (adjustment_qty > 1 AND target = 1) THEN 'delete'
        WHEN adjustment_qty > 1 AND target <> adjustment_qty THEN 'update'
        ELSE 'keep'
    END"""
    is_first_cell = f"NOT is_stored AND result_type_code = {min(ADJUSTMENT_COLUMNS)}"
    error_flags = (
        f"{is_first_cell} AND ({rule}) AS {name}"
        for name, rule in _DERIVED_ERROR_RULES.items()
    )
    ledger = cells.selectExpr("*", f"{action} AS action", *error_flags)
    ledger = ledger.filter(" OR ".join(["action IS NOT NULL", *_DERIVED_ERROR_RULES]))
    if stamp:
        ledger = ledger.withColumn("id", stamp.id_unless_stored(*merge_key))
    return ledger.selectExpr(
        "id",
        *merge_key,
        "cause",
        "if(action IN ('insert', 'update'), target, adjustment_qty) AS adjustment_qty",
        "adjustment_qty AS old_adjustment_qty",
        "action",
        *_DERIVED_ERROR_RULES,
    )


def get_max_stored_adjustments(
    level: AdjustmentLevel, stored: DataFrame, null_as: str = "NULL"
) -> DataFrame:
    """Return each unit's maximum stored value per type as ``adj8``, ``adj3`` and ``adj4``."""
    value_sql = f"CAST(coalesce(adjustment_qty, {null_as}) AS decimal(7, 3))"
    return stored.groupBy(level.key).agg(
        *aggregate_per_code(f"max({value_sql})", "result_type_code", ADJUSTMENT_COLUMNS)
    )


def compare_adjustments(
    level: AdjustmentLevel, stored: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compare the derived adjustment with the maximum stored one for each unit and type.

    A derived value that overflows is returned as null and always sets ``differs``.
    """
    value_columns = {
        code: f"stored_{name}" for code, name in ADJUSTMENT_COLUMNS.items()
    }
    count_columns = {code: f"rows_{name}" for code, name in ADJUSTMENT_COLUMNS.items()}
    derived = {
        code: f"if(has_results, {name}, NULL)"
        for code, name in ADJUSTMENT_COLUMNS.items()
    }
    per_unit = stored.groupBy(level.key).agg(
        *aggregate_per_code("max(adjustment_qty)", "result_type_code", value_columns),
        *aggregate_per_code("count(*)", "result_type_code", count_columns),
    )
    is_overflow = "(has_results AND new_qty IS NULL)"
    return (
        cast_adjustments(with_adjustments(level.units(totals)))
        .join(per_unit, level.key, "left")
        .select(
            lit(level.name).alias("level"),
            col(level.key).alias("unit_id"),
            "has_results",
            unpivot_by_code(
                "result_type_code",
                new_qty=derived,
                stored_qty=value_columns,
                stored_rows=count_columns,
            ),
        )
        .fillna(0, "stored_rows")
        .filter("has_results OR stored_rows > 0")
        .withColumn(
            "differs", expr(f"new_qty IS DISTINCT FROM stored_qty OR {is_overflow}")
        )
        .drop("has_results")
    )


def find_stored_errors(level: AdjustmentLevel, stored: DataFrame) -> DataFrame:
    """Return invalid stored adjustments, which a merge would neither write nor correct individually."""
    return stored.selectExpr(
        f"'{level.name}' AS level",
        "id AS adjustment_id",
        f"{level.key} AS unit_id",
        "result_type_code",
        "adjustment_qty",
        f"{STORED_ERROR_REASON} AS reason",
    ).filter("reason IS NOT NULL")


def find_derived_errors(level: AdjustmentLevel, ledger: DataFrame) -> DataFrame:
    """Return units whose derived adjustments are below 1, overflow, or use incomplete results."""
    flagged = ledger.filter(" OR ".join(_DERIVED_ERROR_RULES))
    return explode_reasons(
        flagged, level.key, **{name: name for name in _DERIVED_ERROR_RULES}
    )


def find_members_without_results(
    strata: DataFrame, results: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return strata that make their pool incomplete, with the number of stored adjustments affected."""
    members = strata.filter(_HAS_POOL_ID)
    adjusted_pools = (
        members.filter(f"category_code IN {ADJUSTED_CATEGORIES}")
        .select(POOL.key)
        .distinct()
        .join(stored.groupBy(POOL.key).count(), POOL.key, "left")
        .selectExpr(POOL.key, "coalesce(count, 0) AS stored_adjustments")
    )
    return (
        join_parent(members.select(POOL.key, "expansion_id"), adjusted_pools, POOL.key)
        .join(results.select("expansion_id").distinct(), "expansion_id", "left_anti")
        .select(POOL.key, "expansion_id", "stored_adjustments")
    )
