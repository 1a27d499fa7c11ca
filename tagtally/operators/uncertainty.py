"""Standard errors and confidence intervals for estimates of tagged fish."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pandas_udf, xxhash64

from tagtally.codes import SCOPE
from tagtally.operators.estimates import (
    HAS_FACTOR,
    HAS_TAG_CODE,
    count_decoded_per_stratum,
    get_decoded_tags,
    expanded_sum,
)
from tagtally.operators.joins import shuffle_tasks

# Factors are resampled in bands of this width, in hundredths, to bound the work per task.
# Factors have at most six digits, so a scope has at most 1,000 bands.
_BAND_WIDTH = 1000


def poisson_bootstrap(
    fish: DataFrame, strata: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Compute each scope's estimate with a bootstrap standard error and 95% confidence interval.

    Each replicate gives every recovery a Poisson(1) weight. The weights of n recoveries with the
    same scope and factor sum to Poisson(n), so one draw per distinct factor gives the same
    distribution as one per fish. Each factor band has its own seed, which makes the result
    deterministic regardless of partitioning and task retries.
    """
    if replicates < 2:
        raise ValueError("a standard error needs at least 2 replicates")

    @pandas_udf("array<double>")
    def resample(seeds: pd.Series, factors: pd.Series, counts: pd.Series) -> pd.Series:
        sums = [
            np.random.default_rng(int(band_seed) % 2**64).poisson(
                n, (replicates, len(n))
            )
            @ f
            / 100
            for band_seed, f, n in zip(seeds, factors, counts)
        ]
        return pd.Series(sums, dtype=object)

    @pandas_udf("std_error double, low double, high double")
    def summarize(band_sums: pd.Series) -> pd.DataFrame:
        totals = np.array(
            [sums.reshape(-1, replicates).sum(axis=0) for sums in band_sums]
        )
        low, high = np.quantile(totals, [0.025, 0.975], axis=1)
        return pd.DataFrame(
            {"std_error": totals.std(axis=1, ddof=1), "low": low, "high": high}
        )

    bands = (
        count_decoded_per_stratum(fish, strata.where(HAS_FACTOR))
        .where("decoded > 0")
        .groupBy(*SCOPE, "expansion_factor_qty")
        .agg(expr("sum(decoded) AS decoded"))
        .withColumn("hundredths", expr("bigint(expansion_factor_qty * 100)"))
        .withColumn("band", expr(f"hundredths div {_BAND_WIDTH}"))
        # Few rows, but expensive to process. An explicit partition count prevents AQE coalescing.
        .repartition(shuffle_tasks(strata), *SCOPE, "band")
        .groupBy(*SCOPE, "band")
        .agg(
            expr("sum(decoded) AS observed"),
            expr(f"{expanded_sum('decoded')} AS estimated"),
            expr("sort_array(collect_list(struct(hundredths, decoded))) AS factors"),
        )
    )
    band_seed = xxhash64(lit(seed), *SCOPE, "band")
    return (
        bands.withColumn(
            "sums", resample(band_seed, "factors.hundredths", "factors.decoded")
        )
        .groupBy(*SCOPE)
        .agg(
            expr("sum(observed) AS observed"),
            expr("CAST(sum(estimated) AS decimal(20, 2)) AS estimated"),
            expr(
                "flatten(sort_array(collect_list(struct(band, sums))).sums) AS band_sums"
            ),
        )
        .withColumn("spread", summarize("band_sums"))
        .select(*SCOPE, "observed", "estimated", "spread.*")
    )


def compute_tag_precision(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute each tag code's yearly estimate and standard error from sampling and catch variance.

    A stratum's estimate is m * f, for m recoveries and factor f. Sampling each tagged fish with
    probability 1 / f contributes variance m * f * (f - 1). An estimated catch with coefficient of
    variation c adds (m * f * c)^2, minus the product term from Goodman, "On the Exact Variance of
    Products" (1960). Strata are assumed independent, and a catch with no coefficient is treated
    as exact.
    """
    factor = "expansion_factor_qty"
    catch_cv = "catch_coefficient_of_variation_qty"
    fish_with_code = fish.where(HAS_TAG_CODE)
    strata_with_factor = strata.where(HAS_FACTOR)
    return (
        get_decoded_tags(
            fish_with_code, strata_with_factor, "run_year", factor, catch_cv
        )
        .groupBy("run_year", "tag_code", "expansion_id", factor, catch_cv)
        .agg(expr("count(*) AS decoded"))
        .selectExpr(
            "*",
            f"double(decoded) * {factor} * greatest({factor} - 1, 0) AS from_sample",
            f"pow(coalesce({catch_cv}, 0), 2) * (pow(decoded * {factor}, 2) - from_sample)"
            " AS from_catch",
        )
        .groupBy("run_year", "tag_code")
        .agg(
            expr("sum(decoded) AS observed"),
            expr(f"{expanded_sum('decoded')} AS estimated"),
            expr("sqrt(sum(from_sample + from_catch)) AS std_error"),
        )
        .selectExpr("*", "std_error / estimated AS relative_error")
    )
