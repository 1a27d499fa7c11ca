"""Jobs that apply expansion factors to estimate the number of tagged fish in the catch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagtally.codes import ESCAPEMENT_FISHERIES
from tagtally.operators import cohorts, estimates, factors, uncertainty
from tagtally.sources.files import resolve_output_dir
from tagtally.sources.tables import Tables
from tagtally.sources.year_tables import publish_by_year


def factor_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all adjustments and factors from recoveries; write them partitioned by run year."""
    tables = Tables(spark, data_dir)
    rebuilt = factors.rebuild_factors(tables.strata, tables["recovery_fish"])
    return publish_by_year(
        rebuilt, resolve_output_dir(spark, output_dir) / "factors"
    ).drop("run_year")


def expanded_tag_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the catch per scope and tag code, and write the result partitioned by run year."""
    tables = Tables(spark, data_dir)
    estimated = estimates.estimate_by_scope_and_tag(
        tables["recovery_fish"], tables.strata
    )
    return publish_by_year(
        estimated, resolve_output_dir(spark, output_dir) / "estimates"
    )


def tag_fishery_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fishery's share of a tag code's estimated catch, across all years."""
    tables = Tables(spark, data_dir)
    return estimates.compute_fishery_shares(tables["recovery_fish"], tables.strata)


def top_tag_contributions(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List the tag codes with the largest estimated catch in each year and fishery."""
    tables = Tables(spark, data_dir)
    return estimates.get_top_tags(tables["recovery_fish"], tables.strata, top)


def cohort_reconstruction(
    spark: SparkSession,
    data_dir: str,
    survival: float = 0.8,
    escapement_codes: Sequence[str] = ESCAPEMENT_FISHERIES,
) -> DataFrame:
    """Reconstruct each tag code's yearly abundance, exploitation rate and maturation rate.

    A year's cohort is its harvest and escapement plus the fish remaining at sea, back-calculated
    from later recoveries using the annual ``survival`` rate. The exploitation rate is the fraction
    of the cohort caught, and the maturation rate is the fraction of the remainder that returned to
    spawn. Incomplete cohorts, with fish still to return, are underestimated.
    """
    tables = Tables(spark, data_dir)
    fish, fisheries = tables.several("recovery_fish", "fishery_lut")
    returns = cohorts.compute_yearly_returns(
        fish, tables.strata, fisheries, escapement_codes
    )
    return cohorts.reconstruct_cohorts(returns, survival)


def pooling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pool's estimate with the result of expanding its strata individually."""
    tables = Tables(spark, data_dir)
    return estimates.compare_pooled_and_unpooled(tables["recovery_fish"], tables.strata)


def late_entry_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each scope's estimate was recorded as of year end and one year later."""
    tables = Tables(spark, data_dir)
    return estimates.compute_estimate_revisions(tables["recovery_fish"], tables.strata)


def double_entry_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate recovery records inflate each scope's estimate."""
    tables = Tables(spark, data_dir)
    return estimates.superseded_entries(tables["recovery_fish"], tables.strata)


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the number of distinct tag codes each fishery recovered, per year and overall."""
    tables = Tables(spark, data_dir)
    return estimates.approx_count_distinct_tags(tables["recovery_fish"], tables.strata)


def tag_estimate_bootstrap(
    spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute a bootstrap standard error and 95% confidence interval for each scope's estimate."""
    tables = Tables(spark, data_dir)
    return uncertainty.poisson_bootstrap(
        tables["recovery_fish"], tables.strata, replicates, seed
    )


def tag_estimate_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of each tag code's yearly estimate, including catch variance."""
    tables = Tables(spark, data_dir)
    return uncertainty.compute_tag_precision(tables["recovery_fish"], tables.strata)
