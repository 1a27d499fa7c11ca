"""Reports for planning and monitoring the sampling."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import linkage, monitoring, proposals
from tagtally.sources.tables import Tables

TARGET_SAMPLING_RATE = Fraction(1, 5)


def sampling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of the catch checked for tags, per scope and with rollup subtotals."""
    return monitoring.compute_coverage(Tables(spark, data_dir).strata)


def tag_loss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rates of missing snouts and lost or unreadable tags per sampling agency and year."""
    tables = Tables(spark, data_dir)
    return monitoring.compute_loss_rates(tables["recovery_fish"], tables.strata)


def mark_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of clipped fish among those with and without a detected tag."""
    tables = Tables(spark, data_dir)
    return monitoring.compute_clip_rates(
        tables.strata, tables["checked_tag"], tables["checked_mark"]
    )


def season_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report running catch and sample totals per season, with the prior year's catch to date."""
    return monitoring.compute_season_progress(Tables(spark, data_dir).strata)


def approx_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's data entry lag, to determine when a run year can be finalized."""
    tables = Tables(spark, data_dir)
    return monitoring.compute_entry_lag(tables["recovery_fish"], tables.strata)


def approx_factor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate factor quantiles per fishery and species, and count capped factors."""
    return monitoring.compute_factor_quantiles(Tables(spark, data_dir).strata)


def linked_scope_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scopes connected by shared pools, which must run together for complete pool totals."""
    return linkage.find_scope_groups(Tables(spark, data_dir).strata)


def pool_proposals(
    spark: SparkSession, data_dir: str, target_rate: Fraction = TARGET_SAMPLING_RATE
) -> DataFrame:
    """Propose pools of adjacent periods so that undersampled strata jointly reach a target rate."""
    return proposals.propose_pools(Tables(spark, data_dir).strata, target_rate)
