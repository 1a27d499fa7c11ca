"""Estimates of the tagged fish in the catch: decoded recoveries times their stratum's factor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct

from tagtally.codes import DECODED, ENTRY_ORDER, SCOPE, TYPE_COLUMNS
from tagtally.functions.stamps import utc_date
from tagtally.operators.counts import aggregate_by_stratum
from tagtally.operators.factors import HAS_CATCH_AND_SAMPLE
from tagtally.operators.joins import join_parent, materialize_for_size_stats
from tagtally.operators.pools import IS_MEMBER
from tagtally.sources.files import materialize

IS_DECODED = f"result_type_code = {DECODED}"
HAS_FACTOR = "expansion_factor_qty > 0"
HAS_TAG_CODE = "tag_code <> ''"

# 2^14 registers give a standard error below 1 percent, and near-exact counts of small sets.
_SKETCH_LOG_SIZE = 14


def get_decoded_tags(
    fish: DataFrame, strata: DataFrame, *stratum_columns: str
) -> DataFrame:
    """Return one row per decoded fish in ``strata``, with its ``tag_code`` and ``stratum_columns``.

    Tag codes are mostly distinct within a stratum, so pre-aggregating by code would add a shuffle
    and remove few rows. The join handles skew by salting the hot strata instead.
    """
    tags = fish.filter(IS_DECODED).select("expansion_id", "tag_code")
    return join_parent(
        tags, strata.select("expansion_id", *stratum_columns), "expansion_id"
    )


def count_decoded_per_stratum(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Add the number of ``decoded`` fish to each stratum."""
    return aggregate_by_stratum(
        strata, fish.filter(IS_DECODED), [expr("count(*) AS decoded")]
    )


def estimate_by_scope_and_tag(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Return observed and estimated fish per scope and tag code, and the number without a factor."""
    return (
        get_decoded_tags(fish, strata, *SCOPE, "expansion_factor_qty")
        .groupBy(*SCOPE, "tag_code")
        .agg(
            expr("count(*) AS observed"),
            expr("count_if(expansion_factor_qty IS NULL) AS unexpanded"),
            expr(f"{expanded_sum()} AS estimated"),
        )
    )


def compute_fishery_shares(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute the all-years estimate per tag code and fishery, and its share of the code's total."""
    return (
        _get_expandable_tags(fish, strata)
        .groupBy("tag_code", "fishery_id")
        .agg(
            expr("count(*) AS observed"),
            expr(f"{expanded_sum()} AS estimated"),
            expr("min(run_year) AS first_year"),
            expr("max(run_year) AS last_year"),
        )
        .selectExpr(
            "*",
            "double(estimated) / sum(estimated) OVER (PARTITION BY tag_code) AS share",
        )
    )


def get_top_tags(fish: DataFrame, strata: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` tag codes by estimate per year and fishery; ties go to the smaller code.

    Spark applies the rank limit in every task before the shuffle, so no task sorts a whole group.
    """
    group_columns = ("run_year", "fishery_id")
    rank_window = Window.partitionBy(*group_columns).orderBy(
        desc("estimated"), "tag_code"
    )
    return (
        _get_expandable_tags(fish, strata)
        .groupBy(*group_columns, "tag_code")
        .agg(expr("count(*) AS observed"), expr(f"{expanded_sum()} AS estimated"))
        .withColumn("tag_rank", row_number().over(rank_window))
        .filter(col("tag_rank") <= top_n)
        .select(*group_columns, "tag_rank", "tag_code", "observed", "estimated")
    )


def compute_estimate_revisions(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute each scope's estimate from fish entered by run year end, a year later, and to date."""
    counts_by_entry_year = (
        fish.filter(IS_DECODED)
        .groupBy(
            "expansion_id", expr(f"year({utc_date('create_datetime')}) AS entry_year")
        )
        .agg(expr("count(*) AS decoded"))
    )
    return (
        counts_by_entry_year.join(strata.filter(HAS_FACTOR), "expansion_id")
        .withColumn("years_late", expr("bigint(entry_year) - run_year"))
        .groupBy(*SCOPE)
        .agg(
            expr("sum(decoded) AS observed"),
            expr(
                f"{expanded_sum('if(years_late <= 0, decoded, 0)')} AS estimated_year_end"
            ),
            expr(
                f"{expanded_sum('if(years_late <= 1, decoded, 0)')} AS estimated_next_year"
            ),
            expr(f"{expanded_sum('decoded')} AS estimated_final"),
        )
    )


def compare_pooled_and_unpooled(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Compare each pool's unadjusted catch/sample estimate with the sum of its members' estimates."""
    estimate_sql = "double(decoded) * catch_count / tag_checked_count"
    return (
        count_decoded_per_stratum(fish, strata.filter(IS_MEMBER))
        .groupBy("pooled_expansion_id")
        .agg(
            expr("count(*) AS members"),
            expr(f"count_if(({HAS_CATCH_AND_SAMPLE}) IS NOT TRUE) AS unexpandable"),
            expr(
                f"sum(if({HAS_CATCH_AND_SAMPLE}, {estimate_sql}, 0)) AS separate_estimate"
            ),
            expr("sum(decoded) AS decoded"),
            expr("sum(catch_count) AS catch_count"),
            expr("sum(tag_checked_count) AS tag_checked_count"),
        )
        .filter(HAS_CATCH_AND_SAMPLE)
        .selectExpr(
            "pooled_expansion_id",
            "members",
            "unexpandable",
            "decoded",
            f"{estimate_sql} AS pooled_estimate",
            "separate_estimate",
        )
    )


def compare_old_and_new_estimates(
    stratum_ledger: DataFrame, counts: DataFrame
) -> DataFrame:
    """Compare each scope's estimates under the old and new factors in a run's ledger."""
    decoded = counts.selectExpr("expansion_id", f"{TYPE_COLUMNS[DECODED]} AS decoded")
    return (
        stratum_ledger.join(decoded.filter("decoded > 0"), "expansion_id")
        .groupBy(*SCOPE)
        .agg(
            expr("sum(decoded) AS observed"),
            expr(
                f"{expanded_sum('decoded', 'old_expansion_factor_qty')} AS old_estimate"
            ),
            expr(f"{expanded_sum('decoded')} AS new_estimate"),
        )
        .selectExpr(
            "*",
            "try_divide(double(new_estimate - old_estimate), old_estimate) AS relative_change",
        )
    )


def superseded_entries(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Count the entries in each scope that are superseded by a later entry for the same recovery.

    Runs count every entry, so ``overestimate`` is how much the estimate would drop if each recovery
    were deduplicated to its latest entry. Columns other than ``recovery_id`` are shuffled only for
    the few recoveries that have duplicates.
    """
    duplicate_ids = materialize_for_size_stats(
        fish.groupBy("recovery_id").count().filter("count > 1").drop("count")
    )
    entries = materialize(
        join_parent(
            fish.select("recovery_id", *ENTRY_ORDER),
            duplicate_ids,
            "recovery_id",
            "left_semi",
        )
    )
    latest = entries.groupBy("recovery_id").agg(
        F.max(struct(*ENTRY_ORDER)).alias("latest")
    )
    superseded = (
        entries.selectExpr(*ENTRY_ORDER, "1 AS weight")
        .unionByName(latest.selectExpr("latest.*", "-1 AS weight"))
        .groupBy("expansion_id")
        .agg(
            expr("sum(weight) AS entries"),
            expr(f"sum(if({IS_DECODED}, weight, 0)) AS decoded"),
        )
        .filter("entries > 0")
    )
    return (
        superseded.join(strata, "expansion_id")
        .groupBy(*SCOPE)
        .agg(
            expr("sum(entries) AS superseded_entries"),
            expr("sum(decoded) AS superseded_decoded"),
            expr(f"{expanded_sum('decoded')} AS overestimate"),
        )
    )


def approx_count_distinct_tags(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Estimate distinct tag code counts per fishery and year, and over all years (null ``run_year``).

    The all-years counts merge the yearly HyperLogLog sketches, so the fish table is read once.
    """
    return (
        get_decoded_tags(fish.filter(HAS_TAG_CODE), strata, "fishery_id", "run_year")
        .groupBy("fishery_id", "run_year")
        .agg(
            expr("count(*) AS observed"),
            expr(f"hll_sketch_agg(tag_code, {_SKETCH_LOG_SIZE}) AS tags"),
        )
        .withColumn("run_year", expr("explode(array(run_year, NULL))"))
        .groupBy("fishery_id", "run_year")
        .agg(expr("sum(observed) AS observed"), expr("hll_union_agg(tags) AS tags"))
        # An unmerged sketch's estimate depends on update order. Merging it with itself makes the
        # result deterministic: only the registers remain, and they depend only on the set of codes.
        .withColumn("distinct_tags", expr("hll_sketch_estimate(hll_union(tags, tags))"))
        .drop("tags")
    )


def expanded_sum(recoveries: str = "1", factor: str = "expansion_factor_qty") -> str:
    """Return SQL for the exact sum of ``recoveries`` times ``factor``, or 0 if no row has a factor."""
    return f"CAST(coalesce(sum({recoveries} * {factor}), 0) AS decimal(20, 2))"


def _get_expandable_tags(fish: DataFrame, strata: DataFrame) -> DataFrame:
    columns = ("run_year", "fishery_id", "expansion_factor_qty")
    return get_decoded_tags(
        fish.filter(HAS_TAG_CODE), strata.filter(HAS_FACTOR), *columns
    )
