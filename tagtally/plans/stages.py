"""Read-only views of each pipeline stage's inputs, for tracing a value back to its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagtally.codes import FACTOR_CAP, Scope
from tagtally.functions.formulas import with_factor
from tagtally.operators import adjustments, counts, factors, pools, results, snapshots
from tagtally.operators.adjustments import POOL, STRATUM
from tagtally.operators.scopes import candidates, filter_by_scopes
from tagtally.plans.selection import DEFAULT_SCOPES
from tagtally.sources.tables import Tables


def stratum_scope(
    spark: SparkSession, data_dir: str, scopes: Sequence[Scope] = DEFAULT_SCOPES
) -> DataFrame:
    """Return the strata in the given scopes, with all their columns."""
    tables = Tables(spark, data_dir)
    return filter_by_scopes(
        tables["expansion"], tables["fishery_lut"], tables["species_lut"], scopes
    )


def candidate_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List strata eligible for stratum- or pool-level adjustments, flagging factor candidates."""
    tables = Tables(spark, data_dir)
    return candidates(tables.strata, tables["fishery_lut"], tables["species_lut"])


def compare_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each stratum's stored values for comparison after a run."""
    tables = Tables(spark, data_dir)
    return snapshots.snapshot(tables.strata, tables[STRATUM.table])


def result_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored count for every stratum and result type, defaulting to zero."""
    tables = Tables(spark, data_dir)
    return results.build_dense_grid(
        tables.strata, tables["expansion_result"], tables["result_type_lut"]
    )


def recovery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stratum's fish by result type, including the types that a run doesn't count."""
    tables = Tables(spark, data_dir)
    return counts.count_all_types(tables.strata, tables["recovery_fish"])


def recovery_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stratum's fish by counted result type, pivoted into snout counts st1 to st9."""
    tables = Tables(spark, data_dir)
    recount_df = counts.count_types(tables.strata, tables["recovery_fish"])
    return recount_df.withColumnsRenamed(
        {name: f"s{name}" for name in recount_df.columns[1:]}
    )


def snout_count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stratum and result type whose stored count differs from a recount."""
    tables = Tables(spark, data_dir)
    recount_df = counts.count_types(
        tables.strata, tables["recovery_fish"], "category_code"
    )
    comparison_df = results.with_stored_counts(recount_df, tables["expansion_result"])
    return results.find_count_differences(comparison_df)


def mark_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stratum's fish by external mark code."""
    tables = Tables(spark, data_dir)
    return counts.count_mark_codes(
        tables.strata, tables["recovery_fish"], tables["mark_lut"]
    )


def mark_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stratum's fish in the four adipose clip classes."""
    tables = Tables(spark, data_dir)
    recount_df = counts.count_clip_classes(
        tables.strata, tables["recovery_fish"], tables["mark_lut"]
    )
    return recount_df.selectExpr("*", f"{counts.MARKED_FISH} AS total")


def pooled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List strata that have a pool flag or pool ID, with their period, catch and sample."""
    tables = Tables(spark, data_dir)
    return pools.get_memberships(tables.strata, tables["pooled_expansion"])


def pooled_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate member strata into each pool's total catch, total sample and period range."""
    return pools.rollup(Tables(spark, data_dir).strata)


def pool_stage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scope's pools can be updated, with the reason if they cannot."""
    tables = Tables(spark, data_dir)
    return pools.get_scope_status(tables.strata, tables["pooled_expansion"])


def pooled_tag_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each pool's stored results by type and derive its three adjustments."""
    return adjustments.derive_adjustments(
        POOL, _get_stored_totals(Tables(spark, data_dir))
    )


def stratum_tag_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each unpooled stratum's stored results by type and derive its three adjustments."""
    return adjustments.derive_adjustments(
        STRATUM, _get_stored_totals(Tables(spark, data_dir))
    )


def adjustment_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recomputed adjustments with the stored ones, for review before a merge."""
    tables = Tables(spark, data_dir)
    totals_df = _get_stored_totals(tables)
    return adjustments.compare_adjustments(
        POOL, tables[POOL.table], totals_df
    ).unionByName(
        adjustments.compare_adjustments(STRATUM, tables[STRATUM.table], totals_df)
    )


def factor_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catch, sample, awareness and adjustments used for each stratum's factor."""
    tables = Tables(spark, data_dir)
    return factors.gather_inputs(tables.strata, *tables.several(*factors.INPUT_TABLES))


def expansion_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stratum's factor with its inputs and its unrounded, uncapped value."""
    factors_df = with_factor(factor_inputs(spark, data_dir), uncapped="uncapped_factor")
    return factors_df.selectExpr("*", f"factor <=> {FACTOR_CAP} AS capped")


def _get_stored_totals(tables: Tables) -> DataFrame:
    return results.stratum_totals(tables.strata, tables["expansion_result"])
