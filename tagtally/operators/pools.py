"""Validation and aggregation of pools: undersampled strata sharing catch, sample and adjustments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.codes import SCOPE
from tagtally.operators.joins import join_parent
from tagtally.operators.ledgers import update_if_different
from tagtally.sources.schemas import UPDATED_COLUMNS

# SQL predicate for strata whose catch and sample count towards a pool.
IS_MEMBER = "pooled_data_indicator AND pooled_expansion_id IS NOT NULL"

_HAS_POOL_LINK = "pooled_data_indicator OR pooled_expansion_id IS NOT NULL"

# Evaluates to null for a null indicator, which is not treated as inconsistent.
_CONTRADICTS_POOL_ID = "pooled_data_indicator = (pooled_expansion_id IS NULL)"

# Maps each pool column to its aggregate function and source stratum column.
_ROLLUP_AGGREGATES = {
    "period_begin_number": ("min", "time_period_number"),
    "period_end_number": ("max", "time_period_number"),
    "pooled_catch_count": ("sum", "catch_count"),
    "pooled_tag_checked_count": ("sum", "tag_checked_count"),
}

# Stratum columns that this module reads, in addition to the stratum id and pool id.
MEMBER_COLUMNS = (
    *SCOPE,
    "pooled_data_indicator",
    *sorted({name for _, name in _ROLLUP_AGGREGATES.values()}),
)


def linked_strata(strata: DataFrame, *extra_cols: str) -> DataFrame:
    """Return strata with a pooled flag or pool id, keeping pooling columns and ``extra_cols``.

    Other strata neither contribute to a pool nor have an invalid pool reference. Only
    ``get_scope_status`` needs the unfiltered strata.
    """
    columns = ("expansion_id", "pooled_expansion_id", *MEMBER_COLUMNS, *extra_cols)
    return strata.filter(_HAS_POOL_LINK).select(*columns)


def get_memberships(strata: DataFrame, pools: DataFrame) -> DataFrame:
    """Return strata with a pooled flag or pool id, and whether that pool exists in ``pools``."""
    linked = strata.filter(_HAS_POOL_LINK).select(
        "pooled_expansion_id",
        "expansion_id",
        *SCOPE,
        "pooled_data_indicator",
        "time_period_number",
        "catch_count",
        "tag_checked_count",
    )
    return join_parent(
        linked, _select_stored_ids(pools), "pooled_expansion_id", "left"
    ).fillna(False, "pool_stored")


def find_consistency_errors(strata: DataFrame) -> DataFrame:
    """Return strata whose pooled flag is inconsistent with their pool id."""
    return strata.filter(_CONTRADICTS_POOL_ID).selectExpr(
        "expansion_id",
        *SCOPE,
        "pooled_expansion_id",
        "if(pooled_data_indicator, 'flag_without_pool', 'pool_without_flag') AS reason",
    )


def missing_pools(strata: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the pools referenced by member strata but missing from ``pools``, per scope."""
    return (
        strata.filter(IS_MEMBER)
        .groupBy(*SCOPE, "pooled_expansion_id")
        .agg(F.expr("count(*) AS strata"))
        .join(_select_stored_ids(pools), "pooled_expansion_id", "left_anti")
        .select(*SCOPE, "pooled_expansion_id", "strata")
    )


def get_scope_status(strata: DataFrame, pools: DataFrame) -> DataFrame:
    """Return whether each scope's pools are 'ready' to update, with counts of blocking errors."""
    return (
        strata.groupBy(*SCOPE, "pooled_expansion_id", "pooled_data_indicator")
        .agg(F.expr("count(*) AS strata"))
        .join(_select_stored_ids(pools), "pooled_expansion_id", "left")
        .groupBy(*SCOPE)
        .agg(
            F.expr(f"sum(if({_HAS_POOL_LINK}, strata, 0)) AS pooled_strata"),
            F.expr(
                f"sum(if({_CONTRADICTS_POOL_ID}, strata, 0)) AS inconsistent_strata"
            ),
            F.expr(f"count_if({IS_MEMBER} AND pool_stored IS NULL) AS missing_pools"),
        )
        .selectExpr(
            "*",
            """CASE
                WHEN pooled_strata = 0 THEN 'no_pools'
                WHEN inconsistent_strata > 0 THEN 'inconsistent'
                WHEN missing_pools > 0 THEN 'missing_pool'
                ELSE 'ready'
            END AS status""",
        )
    )


def filter_blocked_scopes(status: DataFrame) -> DataFrame:
    """Filter ``get_scope_status`` to scopes whose invalid references would corrupt pool totals."""
    return status.filter("status IN ('inconsistent', 'missing_pool')")


def aggregate_members(strata: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate member count, period range, catch and sample by pool and ``group_keys``."""
    return (
        strata.filter(IS_MEMBER)
        .groupBy("pooled_expansion_id", *group_keys)
        .agg(
            F.expr("count(*) AS members"),
            *(
                F.expr(f"{agg}({source}) AS {name}")
                for name, (agg, source) in _ROLLUP_AGGREGATES.items()
            ),
        )
    )


def rollup(strata: DataFrame) -> DataFrame:
    """Return each pool's ``aggregate_members`` totals and the number of ``scopes`` it spans."""
    return (
        aggregate_members(strata, *SCOPE)
        .groupBy("pooled_expansion_id")
        .agg(
            F.expr("sum(members) AS members"),
            *(
                F.expr(f"{agg}({name}) AS {name}")
                for name, (agg, _) in _ROLLUP_AGGREGATES.items()
            ),
            F.expr("count(*) AS scopes"),
        )
    )


def merge_pools(
    pools: DataFrame, strata: DataFrame, status: DataFrame, set_begin: bool = False
) -> DataFrame:
    """Build the ``pooled_expansion`` ledger by aggregating the strata of unblocked scopes.

    A pool is flagged ``edited`` if any aggregate differs from its stored value; a null on either
    side does not count as a difference. An edit clears the coefficient of variation, which applied
    to the old catch. The begin period is compared but only updated if ``set_begin`` is true, so by
    default a pool that differs only in that column is flagged on every run without changing.
    """
    members = strata.filter(IS_MEMBER).select("pooled_expansion_id", *MEMBER_COLUMNS)
    unblocked = join_parent(
        members, filter_blocked_scopes(status).select(*SCOPE), SCOPE, "left_anti"
    )
    new_totals = aggregate_members(unblocked).selectExpr(
        "pooled_expansion_id AS id",
        *(f"{name} AS new_{name}" for name in _ROLLUP_AGGREGATES),
    )
    has_changes = " OR ".join(f"{name} <> new_{name}" for name in _ROLLUP_AGGREGATES)
    updates = {
        name: f"new_{name}" if name in _ROLLUP_AGGREGATES else "NULL"
        for name in UPDATED_COLUMNS["pooled_expansion"]
    }
    if not set_begin:
        updates["period_begin_number"] = "period_begin_number"
    return (
        pools.join(new_totals, "id", "left")
        .withColumn("edited", F.expr(f"({has_changes}) IS TRUE"))
        .selectExpr(
            "id",
            *(
                f"if(edited, {expr}, {name}) AS {name}"
                for name, expr in updates.items()
            ),
            *(f"{name} AS old_{name}" for name in updates),
            "edited",
        )
        .withColumn("action", update_if_different("pooled_expansion"))
    )


def _select_stored_ids(pools: DataFrame) -> DataFrame:
    return pools.selectExpr("id AS pooled_expansion_id", "true AS pool_stored")
