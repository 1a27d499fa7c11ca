"""Expansion factors: the number of tagged fish in the catch that one recovery represents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tagtally.codes import ADJUSTMENT_COLUMNS, SAMPLED_CATCH, TYPE_COLUMNS
from tagtally.functions.coded import explode_reasons
from tagtally.functions.formulas import cast_adjustments, with_adjustments, with_factor
from tagtally.operators.adjustments import (
    POOL,
    STRATUM,
    AdjustmentLevel,
    get_max_stored_adjustments,
)
from tagtally.operators.counts import aggregate_by_stratum, type_count_aggs
from tagtally.operators.joins import HotKeys, join_parent
from tagtally.operators.ledgers import changes, update_if_different
from tagtally.operators.pools import IS_MEMBER
from tagtally.sources.schemas import SCHEMAS, UPDATED_COLUMNS

IS_SAMPLED = f"category_code = {SAMPLED_CATCH}"
HAS_CATCH_AND_SAMPLE = "catch_count > 0 AND tag_checked_count > 0"

# SQL predicates for strata whose factor comes from their own counts, or from their pool's counts.
EXPANDED_ALONE = (
    f"{IS_SAMPLED} AND NOT pooled_data_indicator AND {HAS_CATCH_AND_SAMPLE}"
)
EXPANDED_BY_POOL = f"{IS_SAMPLED} AND {IS_MEMBER}"

# Tables passed to ``gather_inputs`` after ``strata``, in argument order.
INPUT_TABLES = ("pooled_expansion", POOL.table, STRATUM.table)

_MUTABLE_COLUMNS = UPDATED_COLUMNS["expansion"]


def _select_pool_counts(pools: DataFrame) -> DataFrame:
    return pools.selectExpr(
        "id AS pooled_expansion_id",
        "pooled_catch_count AS catch_count",
        "pooled_tag_checked_count AS tag_checked_count",
    )


def _join_pooled_strata(
    strata: DataFrame,
    per_pool: DataFrame,
    *extra_columns: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    columns = ("expansion_id", POOL.key, "awareness_qty", *extra_columns)
    return join_parent(
        strata.filter(EXPANDED_BY_POOL).select(*columns), per_pool, POOL.key, hot=hot
    )


def _select_input_columns(df: DataFrame, level: AdjustmentLevel) -> DataFrame:
    return df.selectExpr(
        "expansion_id",
        f"'{level.name}' AS source",
        "catch_count",
        "tag_checked_count",
        "coalesce(awareness_qty, 0.000) AS awareness_qty",
        *(f"coalesce({name}, 1.000) AS {name}" for name in ADJUSTMENT_COLUMNS.values()),
    )


def gather_unpooled_inputs(
    strata: DataFrame, stratum_adjustments: DataFrame
) -> DataFrame:
    """Return the subset of ``gather_inputs`` for individually expanded strata."""
    max_adjustments = get_max_stored_adjustments(
        STRATUM, stratum_adjustments, null_as="1"
    )
    return _select_input_columns(
        strata.filter(EXPANDED_ALONE).join(max_adjustments, STRATUM.key, "left"),
        STRATUM,
    )


def gather_inputs(
    strata: DataFrame,
    pools: DataFrame,
    pool_adjustments: DataFrame,
    stratum_adjustments: DataFrame,
    linked_strata: DataFrame | None = None,
    hot_pools: HotKeys | None = None,
) -> DataFrame:
    """Return the catch, sample, awareness and adjustments of each stratum that gets a factor.

    ``source`` indicates whether the inputs come from the stratum or its pool; awareness always comes
    from the stratum. Missing awareness defaults to 0, and a missing or null adjustment to 1. If the
    caller passes materialized ``linked_strata``, pool members are read from it instead of ``strata``.
    """
    max_adjustments = get_max_stored_adjustments(POOL, pool_adjustments, null_as="1")
    per_pool = _select_pool_counts(pools).join(max_adjustments, POOL.key, "left")
    pooled = _join_pooled_strata(
        strata if linked_strata is None else linked_strata, per_pool, hot=hot_pools
    )
    return gather_unpooled_inputs(strata, stratum_adjustments).unionByName(
        _select_input_columns(pooled, POOL)
    )


def find_input_errors(
    strata: DataFrame, pools: DataFrame, hot_pools: HotKeys | None = None
) -> DataFrame:
    """Validate the factor inputs and return one row per stratum and failed check."""
    pooled_errors = explode_reasons(
        _join_pooled_strata(strata, _select_pool_counts(pools), hot=hot_pools),
        "expansion_id",
        no_catch_or_sample="coalesce(catch_count, 0) <= 0 OR tag_checked_count <= 0",
        awareness_with_pool="awareness_qty IS NOT NULL",
    )
    missing_pool_flag = strata.filter(
        f"{EXPANDED_ALONE} AND pooled_expansion_id IS NOT NULL"
    )
    return pooled_errors.unionByName(
        missing_pool_flag.selectExpr("expansion_id", "'pool_without_flag' AS reason")
    )


def init_stratum_ledger(expansion: DataFrame) -> DataFrame:
    """Create the initial ledger for ``expansion``, with every action set to 'keep'."""
    return expansion.selectExpr(
        "*",
        "snout_count AS old_snout_count",
        "expansion_factor_qty AS old_expansion_factor_qty",
        "'keep' AS action",
    )


def merge_factors(ledger: DataFrame, inputs: DataFrame) -> DataFrame:
    """Merge the factors computed from ``inputs``, including null ones, into a stratum ledger.

    ``factor_too_low`` flags strata whose factor is null because it is below the column's range.
    """
    computed = with_factor(inputs, uncapped="uncapped").selectExpr(
        "expansion_id AS id",
        "factor",
        "factor IS NULL AND uncapped IS NOT NULL AS factor_too_low",
    )
    factor = expr("if(factor_too_low IS NULL, expansion_factor_qty, factor)")
    return (
        ledger.join(computed, "id", "left")
        .withColumn("expansion_factor_qty", factor)
        .withColumn("action", update_if_different("expansion"))
        .drop("factor")
    )


def merge_snout_counts(ledger: DataFrame, totals: DataFrame) -> DataFrame:
    """Update each non-null snout count in a stratum ledger to its ``result_total``, if present."""
    snout_count = expr("if(snout_count <> result_total, result_total, snout_count)")
    return (
        ledger.join(
            totals.selectExpr("expansion_id AS id", "result_total"), "id", "left"
        )
        .withColumn("snout_count", snout_count)
        .withColumn("action", update_if_different("expansion"))
    )


def drop_static_columns(ledger: DataFrame) -> DataFrame:
    """Prepare a stratum ledger for storage by dropping the many columns that no merge changes."""
    return ledger.drop(
        *{*SCHEMAS["expansion"].names} - {"id", "run_year", *_MUTABLE_COLUMNS}
    )


def restore_static_columns(expansion: DataFrame, ledger: DataFrame) -> DataFrame:
    """Restore the columns removed by ``drop_static_columns``."""
    return expansion.drop(*_MUTABLE_COLUMNS).join(ledger.drop("run_year"), "id")


def apply_stratum_ledger(expansion: DataFrame, ledger: DataFrame) -> DataFrame:
    """Apply a ledger's changes to ``expansion``. Spark can broadcast them if there are few."""
    return update_by_id(expansion, changes(ledger).select("id", *_MUTABLE_COLUMNS))


def update_by_id(expansion: DataFrame, updates: DataFrame) -> DataFrame:
    """Update rows of ``expansion`` with the column values in ``updates``, matching on ``id``."""
    columns = updates.drop("id").columns
    return (
        expansion.join(
            updates.select("id", struct(*columns).alias("edit")), "id", "left"
        )
        .withColumns(
            {name: expr(f"if(edit IS NULL, {name}, edit.{name})") for name in columns}
        )
        .drop("edit")
    )


def rebuild_factors(strata: DataFrame, fish: DataFrame) -> DataFrame:
    """Recompute adjustments and factors from the strata and fish, ignoring stored derived values.

    An adjustment that overflows its column is returned as null, but the factor uses its full value.
    """
    count_columns = ("catch_count", "tag_checked_count")
    counts = aggregate_by_stratum(strata, fish, type_count_aggs())
    per_pool = (
        counts.filter(IS_MEMBER)
        .groupBy(POOL.key)
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in (*count_columns, *TYPE_COLUMNS.values())
            )
        )
        .filter(HAS_CATCH_AND_SAMPLE)
    )
    pooled = _join_pooled_strata(strata, per_pool, "run_year").drop(POOL.key)
    units = counts.filter(EXPANDED_ALONE).select(*pooled.columns).unionByName(pooled)
    return cast_adjustments(with_factor(with_adjustments(units))).selectExpr(
        "expansion_id",
        "run_year",
        "catch_count AS catch",
        "tag_checked_count AS sample",
        *ADJUSTMENT_COLUMNS.values(),
        "factor",
    )
