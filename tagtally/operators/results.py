"""Merge and aggregate the stored recovery counts per stratum and result type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, lit

from tagtally.codes import ADJUSTED_CATEGORIES, COUNTED_TYPES, TYPE_COLUMNS
from tagtally.functions.coded import aggregate_per_code, unpivot_by_code, sum_counts_sql
from tagtally.operators.counts import aggregate_by_stratum
from tagtally.operators.joins import (
    LEAST_HOT_ROWS,
    join_code_list,
    join_parent,
    materialize_for_size_stats,
)
from tagtally.operators.ledgers import changes, match_cells

# SQL predicate for a stratum whose adjustments come from its own results rather than a pool's.
ADJUSTED_ALONE = (
    f"category_code IN {ADJUSTED_CATEGORIES} AND pooled_expansion_id IS NULL"
)

# SQL predicate for such a stratum whose results are deleted because its counted types sum to 0.
IS_PURGED = (
    f"({ADJUSTED_ALONE} AND has_results AND {sum_counts_sql(COUNTED_TYPES)} = 0)"
)

STORED_TYPE_COLUMNS = {code: f"stored_{name}" for code, name in TYPE_COLUMNS.items()}
_ROW_COUNT_COLUMNS = {code: f"rows_{name}" for code, name in TYPE_COLUMNS.items()}
_MERGED_COLUMNS = {code: f"merged_{name}" for code, name in TYPE_COLUMNS.items()}
_NEGATIVE_COLUMNS = {code: f"negative_{name}" for code, name in TYPE_COLUMNS.items()}


def merge_counts(results: DataFrame, counts: DataFrame, *carried: str) -> DataFrame:
    """Merge each stratum's recounted ``t1`` to ``t9`` and return the ``expansion_result`` ledger.

    A positive count is upserted, updating every matching row. A count of 0 deletes only positive
    stored values, since a stored zero or null doesn't contradict it. Rows of other strata and of
    uncounted types are unchanged. ``carried`` names passthrough columns present in both inputs.
    """
    return _ledger(results, counts.withColumn("purged", lit(False)), *carried)


def summarize_results(results: DataFrame) -> DataFrame:
    """Aggregate stored results to one row per stratum, as input to ``with_merge_outcome``."""
    is_counted = f"result_type_code IN {COUNTED_TYPES}"
    is_retained = f"({is_counted} AND recovery_count > 0) IS NOT TRUE"
    return results.groupBy("expansion_id").agg(
        *aggregate_per_code(
            "max(recovery_count)", "result_type_code", STORED_TYPE_COLUMNS
        ),
        *aggregate_per_code("count(*)", "result_type_code", _ROW_COUNT_COLUMNS),
        *aggregate_per_code(
            "sum(least(recovery_count, 0))", "result_type_code", _NEGATIVE_COLUMNS
        ),
        expr(f"sum(if({is_counted}, 0, recovery_count)) AS uncounted"),
        expr(f"count_if({is_retained}) AS staying_rows"),
        expr(
            f"count_if({is_retained} AND recovery_count IS NOT NULL) AS staying_counts"
        ),
    )


def with_merge_outcome(
    counts: DataFrame, summary: DataFrame, include_orphans: bool = False
) -> DataFrame:
    """Add the stored counts and the totals ``merge_counts`` will produce to each stratum's recount.

    Downstream stages need only these totals, so they don't have to wait for the merged rows.
    ``crowded`` flags strata that may have enough stored rows to cause skew. ``include_orphans``
    also returns ``crowded`` ids that are missing from ``counts``, with a null ``recounted``.
    """
    has_fish = f"{sum_counts_sql(COUNTED_TYPES)} > 0"
    merged_total = " + ".join([*_MERGED_COLUMNS.values(), "uncounted"])
    max_rows = " + ".join([*_ROW_COUNT_COLUMNS.values(), "staying_rows"])
    recounted = counts.withColumn("recounted", lit(True))
    joined = recounted.join(
        summary, "expansion_id", "full" if include_orphans else "left"
    )
    outcome = joined.fillna(0, summary.columns[1:]).selectExpr(
        *counts.columns,
        *STORED_TYPE_COLUMNS.values(),
        *_ROW_COUNT_COLUMNS.values(),
        *(
            f"if({name} > 0, {name} * greatest({_ROW_COUNT_COLUMNS[code]}, 1), {_NEGATIVE_COLUMNS[code]})"
            f" AS {_MERGED_COLUMNS[code]}"
            for code, name in TYPE_COLUMNS.items()
        ),
        f"if({has_fish} OR staying_counts > 0, {merged_total}, NULL) AS result_total",
        f"{has_fish} OR staying_rows > 0 AS has_results",
        f"{max_rows} > {LEAST_HOT_ROWS} AS crowded",
        "recounted",
    )
    return outcome.filter("recounted OR crowded")


def get_merged_totals(outcome: DataFrame) -> DataFrame:
    """Return the post-merge ``stratum_totals`` from the output of ``with_merge_outcome``."""
    return outcome.selectExpr(
        "expansion_id",
        "pooled_expansion_id",
        "category_code",
        *(f"{_MERGED_COLUMNS[code]} AS {name}" for code, name in TYPE_COLUMNS.items()),
        "result_total",
        "has_results",
    )


def merge_and_purge(
    results: DataFrame, outcome: DataFrame, may_be_hot: bool = True
) -> DataFrame:
    """Build the ledger of ``merge_counts`` then ``purge_uncounted`` in one pass over results."""
    has_zero_total = f"{' + '.join(_MERGED_COLUMNS.values())} = 0"
    targets = outcome.withColumn(
        "purged", expr(f"{ADJUSTED_ALONE} AND {has_zero_total}")
    )
    return _ledger(results, targets, may_be_hot=may_be_hot)


def _ledger(
    results: DataFrame, targets: DataFrame, *carried: str, may_be_hot: bool = True
) -> DataFrame:
    targets = targets.select("expansion_id", *TYPE_COLUMNS.values(), "purged", *carried)
    merge_keys = ("expansion_id", "result_type_code")
    return (
        match_cells(results, targets, *merge_keys, TYPE_COLUMNS, may_be_hot=may_be_hot)
        .filter("is_stored OR (target > 0 AND NOT is_filled AND purged IS NOT TRUE)")
        .selectExpr(
            "expansion_id",
            "result_type_code",
            *carried,
            "if(target > 0, target, recovery_count) AS recovery_count",
            "recovery_count AS old_recovery_count",
            """CASE
                WHEN NOT is_stored THEN 'insert'
                WHEN purged OR (target = 0 AND recovery_count > 0) THEN 'delete'
                WHEN target > 0 AND target IS DISTINCT FROM recovery_count THEN 'update'
                ELSE 'keep'
            END AS action""",
        )
    )


def get_changed_counts(ledger: DataFrame, *carried: str) -> DataFrame:
    """Return the changed rows of a result ledger with their old and new counts."""
    return changes(ledger).selectExpr(
        "expansion_id",
        *carried,
        "result_type_code",
        "old_recovery_count AS old_count",
        "if(action = 'delete', 0, recovery_count) AS new_count",
        "action",
    )


def stratum_totals(strata: DataFrame, results: DataFrame, *carried: str) -> DataFrame:
    """Sum the results of every stratum, keeping its pool id, category and ``carried`` columns.

    ``t1`` to ``t9`` default to 0. ``result_total`` covers all types and is null if there is no
    non-null count. ``has_results`` indicates whether the stratum has any result rows.
    """
    totals = results.groupBy("expansion_id").agg(
        *aggregate_per_code("sum(recovery_count)", "result_type_code", TYPE_COLUMNS),
        expr("sum(recovery_count) AS result_total"),
        expr("true AS has_results"),
    )
    return (
        strata.select("expansion_id", "pooled_expansion_id", "category_code", *carried)
        .join(totals, "expansion_id", "left")
        .fillna({**dict.fromkeys(TYPE_COLUMNS.values(), 0), "has_results": False})
    )


def result_totals(results: DataFrame) -> DataFrame:
    """Return the ``result_total`` of each stratum that has results."""
    return results.groupBy("expansion_id").agg(
        expr("sum(recovery_count) AS result_total")
    )


def init_result_ledger(results: DataFrame) -> DataFrame:
    """Create an ``expansion_result`` ledger with every row marked as unchanged."""
    return results.selectExpr(
        "*", "recovery_count AS old_recovery_count", "'keep' AS action"
    )


def purge_uncounted(
    ledger: DataFrame, totals: DataFrame, aligned: bool = False
) -> DataFrame:
    """Update a result ledger to delete all rows of unpooled strata whose counted types sum to 0.

    If ``aligned``, the totals are bucketed like the ledger and are joined directly. Otherwise the
    strata to purge are materialized first, so that Spark can broadcast them if there are few.
    """
    purged = totals.filter(IS_PURGED).selectExpr("expansion_id", "true AS purged")
    return (
        join_parent(
            ledger,
            purged if aligned else materialize_for_size_stats(purged),
            "expansion_id",
            "left",
        )
        .filter("purged IS NULL OR action <> 'insert'")
        .withColumn("action", expr("if(purged, 'delete', action)"))
        .drop("purged")
    )


def with_stored_counts(strata: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``stored_t1`` to ``stored_t9``: the maximum stored count of each type, or 0."""
    max_counts = aggregate_per_code(
        "max(recovery_count)", "result_type_code", STORED_TYPE_COLUMNS
    )
    return aggregate_by_stratum(strata, results, max_counts)


def find_count_differences(counts: DataFrame) -> DataFrame:
    """Find each stratum and counted type whose recount differs from ``with_stored_counts``."""
    pairs = unpivot_by_code(
        "result_type_code", old_count=STORED_TYPE_COLUMNS, new_count=TYPE_COLUMNS
    )
    return counts.select("expansion_id", "category_code", pairs).filter(
        "old_count <> new_count"
    )


def build_dense_grid(
    strata: DataFrame, results: DataFrame, result_type_lut: DataFrame
) -> DataFrame:
    """Return the stored count for every stratum and result type in the lookup, defaulting to 0.

    Each stratum's counts are collected into a small map and exploded after the join to the strata,
    so the dense grid itself is never shuffled.
    """
    types = result_type_lut.selectExpr("code AS result_type_code")
    stored_counts = (
        join_code_list(results, types, "result_type_code", "left_semi")
        .groupBy("expansion_id", "result_type_code")
        .agg(expr("max(recovery_count) AS largest"))
        .groupBy("expansion_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(result_type_code, largest))) AS counts"
            )
        )
    )
    all_types = types.agg(collect_list("result_type_code")).scalar()
    return (
        strata.join(stored_counts, "expansion_id", "left")
        .select("expansion_id", "category_code", "counts", all_types.alias("types"))
        .withColumn("result_type_code", explode("types"))
        .selectExpr(
            "expansion_id",
            "category_code",
            "result_type_code",
            "coalesce(try_element_at(counts, result_type_code), 0) AS old_count",
        )
    )
