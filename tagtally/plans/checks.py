"""Read-only data quality checks. Each reports errors in the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import adjustments, audits, factors, pools
from tagtally.operators.adjustments import POOL, STRATUM
from tagtally.sources.schemas import MERGE_KEYS, SCHEMAS
from tagtally.sources.tables import Tables


def pooled_consistency_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strata whose pooled flag contradicts their pool id, blocking their scope's pools."""
    return pools.find_consistency_errors(Tables(spark, data_dir).strata)


def pooled_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing pools referenced by pooled strata, which block their scope's pools."""
    tables = Tables(spark, data_dir)
    return pools.missing_pools(tables.strata, tables["pooled_expansion"])


def pools_missing_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pool members without results, which make every run rebuild the pool's adjustments."""
    tables = Tables(spark, data_dir)
    return adjustments.find_members_without_results(
        tables.strata, tables["expansion_result"], tables[POOL.table]
    )


def factor_input_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strata with missing or inconsistent expansion factor inputs."""
    tables = Tables(spark, data_dir)
    return factors.find_input_errors(tables.strata, tables["pooled_expansion"])


def adjustment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored adjustments that are null, at most 1, or for a non-adjustable result type."""
    tables = Tables(spark, data_dir)
    return adjustments.find_stored_errors(STRATUM, tables[STRATUM.table]).unionByName(
        adjustments.find_stored_errors(POOL, tables[POOL.table])
    )


def repeated_key_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate merge keys, which make counts, tags and adjustments ambiguous."""
    merge_targets = Tables(spark, data_dir).several(*MERGE_KEYS)
    return reduce(
        DataFrame.unionByName, map(audits.repeated_keys, MERGE_KEYS, merge_targets)
    )


def orphan_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing strata, pools, tags or lookup entries."""
    table_names = SCHEMAS.keys() - {"result_type_lut"}
    return audits.find_orphans(
        dict(zip(table_names, Tables(spark, data_dir).several(*table_names)))
    )


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strata whose fish count, snout count, result total and mark total don't reconcile."""
    tables = Tables(spark, data_dir)
    sources = tables.several(
        "recovery_fish", "expansion_result", "checked_tag", "checked_mark"
    )
    return audits.find_unreconciled_strata(tables.strata, *sources)


def stale_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scopes that need a rerun because their counts no longer match the recovery records."""
    tables = Tables(spark, data_dir)
    return audits.find_stale_scopes(
        tables.strata, tables["recovery_fish"], tables["expansion_result"]
    )


def value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strata and recovery records with invalid values to correct before an export."""
    tables = Tables(spark, data_dir)
    strata = audits.find_implausible_strata(tables.strata)
    fish = audits.find_implausible_fish(tables["recovery_fish"])
    return strata.selectExpr(
        "'expansion' AS table_name", "expansion_id AS row_id", "reason"
    ).union(fish.selectExpr("'recovery_fish'", "string(recovery_id)", "reason"))
