"""Cohort reconstruction: estimate a tag group's abundance from its later recoveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, first, lit

from tagtally.operators.estimates import (
    HAS_FACTOR,
    HAS_TAG_CODE,
    get_decoded_tags,
    expanded_sum,
)
from tagtally.operators.joins import join_code_list


def compute_yearly_returns(
    fish: DataFrame,
    strata: DataFrame,
    fishery_lut: DataFrame,
    escapement_codes: Sequence[str],
) -> DataFrame:
    """Sum expanded recoveries into ``harvest`` and ``escapement`` per tag code and run year.

    Escapement covers fish that reached hatcheries and spawning grounds: fisheries whose code exactly
    matches one of ``escapement_codes``. All other fisheries, including unknown ones, are harvest.
    """
    is_escapement = col("code").isin(list(escapement_codes))
    escapement_lut = fishery_lut.filter(is_escapement).selectExpr(
        "id AS fishery_id", "true AS escaped"
    )
    expanded_strata = strata.filter(HAS_FACTOR).select(
        "expansion_id", "run_year", "fishery_id", "expansion_factor_qty"
    )
    classified_strata = join_code_list(expanded_strata, escapement_lut, "fishery_id")
    columns = ("run_year", "escaped", "expansion_factor_qty")
    return (
        get_decoded_tags(fish.filter(HAS_TAG_CODE), classified_strata, *columns)
        .groupBy("tag_code", "run_year")
        .agg(
            expr(f"{expanded_sum('int(escaped IS NULL)')} AS harvest"),
            expr(f"{expanded_sum('int(escaped IS NOT NULL)')} AS escapement"),
        )
    )


def reconstruct_cohorts(returns: DataFrame, survival_rate: float) -> DataFrame:
    """Add the fish ``remaining`` at sea, the ``cohort`` size, and exploitation and maturation rates.

    ``returns`` comes from ``compute_yearly_returns``. A fish recovered d years later represents
    ``1 / survival_rate^d`` fish still at sea. Each year is first projected to the tag code's last
    year, so a single running sum covers all years, even if some are missing.
    """
    if not 0 < survival_rate <= 1:
        raise ValueError("the yearly survival must be above 0 and at most 1")
    latest_first = Window.partitionBy("tag_code").orderBy(desc("run_year"))
    later_years = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    years_left = first("run_year").over(latest_first).cast("long") - col("run_year")
    total_returns = expr("double(harvest + escapement)")
    projected_sum = F.sum(total_returns * F.pow(survival_rate, "years_left")).over(
        later_years
    )
    remaining = coalesce(
        projected_sum * F.pow(survival_rate, -col("years_left")), lit(0.0)
    )
    return (
        returns.withColumn("years_left", years_left)
        .select(*returns.columns, remaining.alias("remaining"))
        .withColumn("cohort", total_returns + col("remaining"))
        .selectExpr(
            "*",
            "harvest / cohort AS exploitation_rate",
            "try_divide(double(escapement), escapement + remaining) AS maturation_rate",
        )
    )
