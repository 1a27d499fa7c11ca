"""Monitoring metrics for the sampling programme: coverage, losses, mark rates and timeliness."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtally.codes import (
    CLIPPED,
    COUNTED_TYPES,
    FACTOR_CAP,
    RETAINED_TYPES_BY_LOSS,
    NO_SNOUT,
    NOT_CLIPPED,
    SCOPE,
    TAG_LOST,
    TYPE_COLUMNS,
    UNREADABLE,
)
from tagtally.functions.coded import aggregate_per_code, sum_counts_sql
from tagtally.functions.stamps import utc_date
from tagtally.operators.counts import type_count_aggs
from tagtally.operators.factors import IS_SAMPLED
from tagtally.operators.joins import join_parent

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_LOSS_RATES = {
    NO_SNOUT: "no_snout_rate",
    TAG_LOST: "lost_rate",
    UNREADABLE: "unreadable_rate",
}


def compute_coverage(strata: DataFrame) -> DataFrame:
    """Compute the fraction of the catch checked for tags, per scope and with rollup subtotals."""
    metrics = {
        "strata": "1",
        "total_catch": "catch_count",
        "total_sample": "coalesce(tag_checked_count, 0)",
        "unsampled_catch": "if(tag_checked_count > 0, 0, catch_count)",
    }
    level = """CASE
        WHEN grouping(run_year) = 1 THEN 'all'
        WHEN grouping(fishery_id) = 1 THEN 'year'
        WHEN grouping(species_id) = 1 THEN 'fishery'
        ELSE 'species'
    END"""
    return (
        strata.filter(f"{IS_SAMPLED} AND catch_count > 0")
        .groupBy(*SCOPE)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()))
        .rollup(*SCOPE)
        .agg(
            F.expr(f"{level} AS level"),
            *(F.expr(f"sum({name}) AS {name}") for name in metrics),
        )
        .selectExpr(
            "level", *SCOPE, *metrics, "total_sample / total_catch AS sampling_rate"
        )
    )


def compute_loss_rates(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute each step's loss rate among the fish that reached it, per year and agency."""
    rates = [
        f"try_divide({TYPE_COLUMNS[code]}, {sum_counts_sql((code, *RETAINED_TYPES_BY_LOSS[code]))}) AS {name}"
        for code, name in _LOSS_RATES.items()
    ]
    return (
        fish.filter(f"result_type_code IN {COUNTED_TYPES}")
        .groupBy("expansion_id")
        .agg(*type_count_aggs())
        .join(strata, "expansion_id")
        .groupBy("run_year", "sample_agency_code")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in TYPE_COLUMNS.values()))
        .selectExpr(
            "run_year",
            "sample_agency_code",
            f"{sum_counts_sql(COUNTED_TYPES)} AS fish",
            *rates,
        )
    )


def compute_clip_rates(
    strata: DataFrame, tags: DataFrame, marks: DataFrame
) -> DataFrame:
    """Compute clip rates from stored counts, per year, species, fishery type and tag detection."""
    status_columns = {CLIPPED: "clipped", NOT_CLIPPED: "not_clipped"}
    is_other_status = f"adipose_clip_status_code NOT IN {tuple(status_columns)}"
    per_tag = marks.groupBy(col("checked_tag_id").alias("id")).agg(
        *aggregate_per_code(
            "sum(fish_count)", "adipose_clip_status_code", status_columns
        ),
        F.expr(f"sum(fish_count) FILTER (WHERE {is_other_status}) AS other_status"),
    )
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in per_tag.columns[1:]
    ]
    return (
        per_tag.join(tags, "id")
        .groupBy("expansion_id", "detected_code")
        .agg(*sums)
        .join(strata, "expansion_id")
        .groupBy(
            "run_year", "species_id", "selective_fishery_type_code", "detected_code"
        )
        .agg(*sums)
        .withColumn("clip_rate", F.expr("try_divide(clipped, clipped + not_clipped)"))
    )


def compute_season_progress(strata: DataFrame) -> DataFrame:
    """Compute per-period and cumulative catch and sample, with the prior year's cumulative catch.

    Each period is also emitted for the next year's season as ``prior_catch``, so one window over a
    season's periods yields both running totals, without a range join.
    """
    season_keys = (*SCOPE, "time_period_type_code")
    period_keys = (*season_keys, "time_period_number")
    season_window = Window.partitionBy(*season_keys).orderBy("time_period_number")
    return (
        strata.filter(IS_SAMPLED)
        .dropna(subset=period_keys)
        .groupBy(*period_keys)
        .agg(
            F.expr("coalesce(sum(catch_count), 0) AS caught"),
            F.expr("coalesce(sum(tag_checked_count), 0) AS checked"),
        )
        .selectExpr(
            *period_keys[1:],
            """stack(2, run_year, caught, checked, NULL, try_add(run_year, 1), NULL, NULL, caught)
               AS (run_year, period_catch, period_sample, prior_catch)""",
        )
        .select(
            *period_keys,
            "period_catch",
            "period_sample",
            F.sum("period_catch").over(season_window).alias("catch_to_date"),
            F.sum("period_sample").over(season_window).alias("sample_to_date"),
            F.sum("prior_catch").over(season_window).alias("prior_catch_to_date"),
        )
        .filter("period_catch IS NOT NULL")
    )


def compute_entry_lag(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the days from recovery to entry, per year and agency."""
    group_keys = ("run_year", "sample_agency_code")
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    lags = fish.filter("recovery_date IS NOT NULL").selectExpr(
        "expansion_id",
        f"datediff({utc_date('create_datetime')}, recovery_date) AS days",
    )
    return (
        join_parent(lags, strata.select("expansion_id", *group_keys), "expansion_id")
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS fish"), *_quantile_aggs("days", quantiles))
    )


def compute_factor_quantiles(strata: DataFrame) -> DataFrame:
    """Compute approximate quantiles of stored factors and the number capped, over all years."""
    return (
        strata.filter(f"{IS_SAMPLED} AND expansion_factor_qty IS NOT NULL")
        .groupBy("fishery_id", "species_id")
        .agg(
            F.expr("count(*) AS strata"),
            F.expr(f"count_if(expansion_factor_qty >= {FACTOR_CAP}) AS capped"),
            *_quantile_aggs(
                "expansion_factor_qty", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
            ),
        )
    )


def _quantile_aggs(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Build named quantile columns from one shared aggregate, so Spark keeps a single sketch."""
    probabilities = ", ".join(map(str, quantiles.values()))
    sketch = (
        f"percentile_approx({column}, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    return [
        F.expr(f"{sketch}[{index}] AS {name}") for index, name in enumerate(quantiles)
    ]
