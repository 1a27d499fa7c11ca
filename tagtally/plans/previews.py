"""Read-only previews of the ``merges`` jobs: row-level changes with old and new values."""

from pyspark.sql import DataFrame, SparkSession

from tagtally.functions.stamps import PREVIEW_STAMP
from tagtally.operators import factors, marks, pools, results
from tagtally.operators.adjustments import (
    POOL,
    STRATUM,
    AdjustmentLevel,
    merge_adjustments,
)
from tagtally.operators.counts import count_clip_classes, count_types
from tagtally.operators.joins import materialize_for_size_stats
from tagtally.operators.ledgers import changes
from tagtally.sources.files import materialize
from tagtally.sources.tables import Tables


def result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result rows that a recount would insert, update or delete."""
    tables = Tables(spark, data_dir)
    counts = count_types(tables.strata, tables["recovery_fish"])
    return results.get_changed_counts(
        results.merge_counts(tables["expansion_result"], counts)
    )


def checked_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag rows that a mark recount would insert, delete or skip as ambiguous."""
    tables = Tables(spark, data_dir)
    return marks.tag_changes(_build_tag_ledger(tables), tables["checked_mark"])


def mark_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a recount's target fish count and parent tag for each clip status."""
    tables = Tables(spark, data_dir)
    return marks.recount_targets(
        tables["checked_mark"], _build_tag_ledger(tables)
    ).selectExpr(
        "expansion_id",
        "if(tag_action = 'insert', NULL, checked_tag_id) AS stored_tag_id",
        "adipose_clip_status_code",
        "target AS fish_count",
        "is_filled AS is_stored",
    )


def checked_mark_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a recount's mark inserts, updates and deletes, including those cascaded from tags."""
    tables = Tables(spark, data_dir)
    ledger = marks.merge_marks(
        tables["checked_mark"], _build_tag_ledger(tables), PREVIEW_STAMP
    )
    return changes(ledger).selectExpr(
        "expansion_id",
        "if(action = 'insert', NULL, id) AS stored_id",
        "adipose_clip_status_code",
        "old_fish_count AS old_count",
        "if(action = 'delete', 0, fish_count) AS new_count",
        "action",
        "tag_action <> 'keep' AS with_tag",
    )


def pooled_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools whose stored totals differ from the totals of their member strata."""
    tables = Tables(spark, data_dir)
    strata = tables.strata
    stored_pools = tables["pooled_expansion"]
    status = materialize_for_size_stats(pools.get_scope_status(strata, stored_pools))
    return (
        pools.merge_pools(stored_pools, strata, status)
        .filter("edited")
        .drop("edited", "action")
    )


def adjustment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool and stratum adjustments a merge would change, with the action and cause."""
    tables = Tables(spark, data_dir)
    totals = materialize(
        results.stratum_totals(tables.strata, tables["expansion_result"])
    )

    def get_level_changes(level: AdjustmentLevel) -> DataFrame:
        ledger = merge_adjustments(level, tables[level.table], totals, PREVIEW_STAMP)
        return changes(ledger).selectExpr(
            f"'{level.name}' AS level",
            f"{level.key} AS unit_id",
            "if(action = 'insert', NULL, id) AS stored_id",
            "result_type_code",
            "old_adjustment_qty AS old_qty",
            "if(action = 'delete', NULL, adjustment_qty) AS new_qty",
            "action",
            "cause",
        )

    return get_level_changes(POOL).unionByName(get_level_changes(STRATUM))


def factor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strata whose stored factor differs from the one computed from stored inputs."""
    tables = Tables(spark, data_dir)
    sources = tables.several(*factors.INPUT_TABLES)
    inputs = factors.gather_inputs(tables.strata, *sources)
    ledger = factors.merge_factors(
        factors.init_stratum_ledger(tables["expansion"]), inputs
    )
    return changes(ledger).selectExpr(
        "id AS expansion_id",
        "old_expansion_factor_qty AS old_factor",
        "expansion_factor_qty AS new_factor",
    )


def snout_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strata whose snout count differs from the total of their stored results."""
    tables = Tables(spark, data_dir)
    totals = results.result_totals(tables["expansion_result"])
    ledger = factors.merge_snout_counts(
        factors.init_stratum_ledger(tables["expansion"]), totals
    )
    return changes(ledger).selectExpr(
        "id AS expansion_id",
        "old_snout_count AS old_snouts",
        "snout_count AS new_snouts",
    )


def _build_tag_ledger(tables: Tables) -> DataFrame:
    counts = count_clip_classes(
        tables.strata, tables["recovery_fish"], tables["mark_lut"]
    )
    return materialize(marks.merge_tags(tables["checked_tag"], counts, PREVIEW_STAMP))
