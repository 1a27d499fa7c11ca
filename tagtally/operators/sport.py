"""Estimate awareness, adjustments and expansion factors for sport fisheries.

Anglers return tags from the unsampled catch, and these are recorded in voluntary strata. Both
awareness and the expansion of these tags are based on the unsampled catch of the whole scope, so
that sampled and voluntary tags together represent its catch without double counting. Pooled strata
get no awareness and are left unchanged.

For adjustments, a sampled and a voluntary stratum are companions if they share a cell: the same
scope, location and period. A cell may contain any number of strata of either category, so
companions are always aggregated per cell rather than joined pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tagtally.codes import (
    ADJUSTED_CATEGORIES,
    ADJUSTMENT_COLUMNS,
    SAMPLED_CATCH,
    SCOPE,
    TAG_EXTRACTED,
    TAG_LOST,
    TYPE_COLUMNS,
    VOLUNTARY_RETURNS,
)
from tagtally.functions.coded import sum_counts_sql
from tagtally.functions.formulas import cast_adjustments, with_adjustments, with_factor
from tagtally.operators.adjustments import STRATUM, get_max_stored_adjustments
from tagtally.operators.factors import (
    EXPANDED_ALONE,
    HAS_CATCH_AND_SAMPLE,
    IS_SAMPLED,
    gather_unpooled_inputs,
    update_by_id,
)
from tagtally.operators.joins import join_code_list, join_parent
from tagtally.operators.results import stratum_totals
from tagtally.operators.snapshots import old_and_new_adjustments
from tagtally.sources.files import materialize

_IS_UNPOOLED = "pooled_expansion_id IS NULL"
_IS_VOLUNTARY = f"category_code = {VOLUNTARY_RETURNS}"
_UNSAMPLED = "CAST(greatest(catch_count - tag_checked_count, 0) AS decimal(19, 0))"
_TAG_SUMS = ("voluntary_tags", "expected_tags")

# Number of interleaved id sequences, so that tasks can generate new ids in parallel.
_ID_SERIES = 1024


def select_sport_strata(
    strata: DataFrame, fishery_lut: DataFrame, fishery_codes: Sequence[str]
) -> DataFrame:
    """Select the sampled and voluntary strata of the given fisheries and add their ``cell`` key.

    Locations are trimmed and uppercased. ``cell`` is null if the location or period is missing.
    """
    fisheries = fishery_lut.filter(col("code").isin(list(fishery_codes)))
    location = "upper(trim(expansion_location_code))"
    cell = f"""if(
        {location} <> '' AND time_period_type_code IS NOT NULL AND time_period_number IS NOT NULL,
        struct({", ".join(SCOPE)}, {location} AS place, time_period_type_code, time_period_number),
        NULL)"""
    eligible = strata.filter(f"category_code IN {ADJUSTED_CATEGORIES}")
    ids = fisheries.selectExpr("id AS fishery_id")
    return join_code_list(eligible, ids, "fishery_id", "left_semi").withColumn(
        "cell", expr(cell)
    )


def estimate_awareness(
    strata: DataFrame, results: DataFrame, min_expected: float
) -> DataFrame:
    """Estimate unpooled strata's awareness: returned tags / tags expected in the unsampled catch.

    Expected tags come from applying each sampled stratum's tag rate to its unsampled catch. The
    ``basis`` is 'scope' if the scope has at least ``min_expected`` expected tags. Otherwise it
    falls back to 'fishery', which aggregates by fishery and species over all scopes that have both
    sampled and voluntary strata.

    Awareness is a proportion, so it is capped at 1. It is null if neither basis qualifies. It is
    also null in a scope with no voluntary stratum, where no returned tags would offset the lower
    factors that awareness produces.
    """

    def build_basis_struct(basis: str) -> Column:
        qualifies = f"expected_tags > 0 AND expected_tags >= {min_expected}"
        return expr(
            f"if({qualifies}, struct('{basis}' AS basis, {', '.join(_TAG_SUMS)}), NULL)"
        )

    unpooled = strata.filter(_IS_UNPOOLED)
    fishery_keys = ["fishery_id", "species_id"]
    per_scope = _sum_tags(_compute_tag_evidence(unpooled, results), *SCOPE)
    per_scope = materialize(per_scope.filter("voluntary_tags IS NOT NULL"))
    per_fishery = _sum_tags(per_scope.dropna(), *fishery_keys).select(
        *fishery_keys, build_basis_struct("fishery").alias("wider")
    )
    selected_basis = join_parent(per_scope, per_fishery, fishery_keys, "left").select(
        *SCOPE, coalesce(build_basis_struct("scope"), "wider").alias("best")
    )
    projected = unpooled.select(
        "expansion_id", *SCOPE, "category_code", "awareness_qty"
    )
    return join_parent(
        projected, materialize(selected_basis), SCOPE, "left"
    ).selectExpr(
        "expansion_id",
        *SCOPE,
        "category_code",
        "best.*",
        """CAST(least(best.voluntary_tags, best.expected_tags) / best.expected_tags
           AS decimal(4, 3)) AS awareness_qty""",
        "awareness_qty AS stored_awareness_qty",
    )


def _compute_tag_evidence(unpooled: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each stratum's voluntary tag returns, or the tags expected in its unsampled catch."""
    # Use integer thousandths of a fish so that summation order can't affect a threshold check.
    tagged = f"bigint(adj8 * 1000) * greatest({sum_counts_sql((TAG_LOST, *TAG_EXTRACTED))}, 0)"
    expected = f"{tagged} * {_UNSAMPLED} div tag_checked_count"
    carried = (*SCOPE, "catch_count", "tag_checked_count", "pooled_data_indicator")
    return with_adjustments(stratum_totals(unpooled, results, *carried)).selectExpr(
        *SCOPE,
        f"if({_IS_VOLUNTARY}, {tagged}, NULL) * 0.001 AS voluntary_tags",
        f"if({EXPANDED_ALONE}, {expected}, NULL) * 0.001 AS expected_tags",
    )


def _sum_tags(tag_counts: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).cast("decimal(24, 3)").alias(name) for name in _TAG_SUMS)
    return tag_counts.groupBy(*keys).agg(*sums)


def with_awareness(expansion: DataFrame, estimates: DataFrame) -> DataFrame:
    """Update awareness in ``expansion``, keeping the stored value where there is no estimate."""
    updates = estimates.selectExpr("expansion_id AS id", "awareness_qty").dropna()
    return update_by_id(expansion, updates)


def compute_totals_with_companions(strata: DataFrame, results: DataFrame) -> DataFrame:
    """Compute unpooled ``stratum_totals``, adding companion totals where awareness is positive.

    With awareness, sampled and voluntary tags are expanded together, so losses from both apply.
    """
    count_columns = list(TYPE_COLUMNS.values())
    totals = materialize(stratum_totals(strata, results, "cell", "awareness_qty"))
    companion_category = (
        f"if({IS_SAMPLED}, {VOLUNTARY_RETURNS}, {SAMPLED_CATCH}) AS category_code"
    )
    sums = struct(
        expr("count(*) AS strata"),
        expr("bool_or(has_results) AS has_results"),
        *(expr(f"sum({name}) AS {name}") for name in count_columns),
    )
    cells = totals.filter("cell IS NOT NULL").groupBy("cell", expr(companion_category))
    companions = cells.agg(sums.alias("others"))
    return (
        join_parent(
            totals.filter(_IS_UNPOOLED), companions, ["cell", "category_code"], "left"
        )
        .withColumn("others", expr("if(awareness_qty > 0, others, NULL)"))
        .selectExpr(
            "expansion_id",
            "pooled_expansion_id",
            "category_code",
            "awareness_qty",
            "has_results OR others.has_results IS TRUE AS has_results",
            "coalesce(others.strata, 0) AS companions",
            *(
                f"{name} + coalesce(others.{name}, 0) AS {name}"
                for name in count_columns
            ),
        )
    )


def compare_with_stored(totals: DataFrame, stored_adjustments: DataFrame) -> DataFrame:
    """Compute adjustments from ``totals`` (null on overflow) and join them to the stored values."""
    max_stored = get_max_stored_adjustments(
        STRATUM, stored_adjustments
    ).withColumnsRenamed(
        {name: f"stored_{name}" for name in ADJUSTMENT_COLUMNS.values()}
    )
    derived = cast_adjustments(
        with_adjustments(totals.drop("pooled_expansion_id", "has_results"))
    )
    return derived.join(max_stored, "expansion_id", "left")


def estimate_factors_without_catch(
    strata: DataFrame, stored_adjustments: DataFrame
) -> DataFrame:
    """Estimate the ``factor`` of unpooled strata that are voluntary, or sampled with no catch.

    The ``basis`` is the first that applies:

    - 'scope': the scope's voluntary tags represent the catch that its sampled strata with awareness
      don't account for. The factor is the mean of those strata's factors, weighted by the catch
      that anglers report on in each;
    - 'covered': the scope's sampled strata have no awareness and already represent its entire
      catch, so the factor is 0 to avoid double counting;
    - 'awareness': in a scope with no sampling, the tags of a voluntary stratum with awareness a are
      expanded by 1 / a;
    - 'observed': the fraction of tags observed is unknown, so a recovery represents only itself and
      its share of the lost tags, as if the entire catch were sampled.
    """
    # Both sums use integer millionths of a fish so that summation order can't change a factor.
    reported = f"CAST({_UNSAMPLED} * awareness_qty * 1000 AS decimal(19, 0))"
    remaining = f"1000000 * {reported} * catch_count div (1000 * tag_checked_count + {reported})"
    has_awareness = f"{_IS_UNPOOLED} AND {EXPANDED_ALONE} AND awareness_qty > 0"
    sampled = (
        strata.filter(
            f"{IS_SAMPLED} AND (pooled_data_indicator OR {HAS_CATCH_AND_SAMPLE})"
        )
        .groupBy(*SCOPE)
        .agg(
            expr(f"sum(if({has_awareness}, {remaining}, 0)) AS left_catch"),
            expr(
                f"sum(if({has_awareness}, bigint(1000 * {reported}), 0)) AS reported_catch"
            ),
        )
        .withColumn("category_code", lit(VOLUNTARY_RETURNS))
    )
    lacks_catch = "coalesce(catch_count, 0) <= 0 AND pooled_data_indicator IS NOT TRUE"
    without_catch = strata.filter(
        f"{_IS_UNPOOLED} AND ({_IS_VOLUNTARY} OR {lacks_catch})"
    ).select(
        "expansion_id", *SCOPE, "category_code", "awareness_qty", "expansion_factor_qty"
    )
    basis = expr(f"""CASE
        WHEN reported_catch > 0 THEN 'scope'
        WHEN reported_catch = 0 THEN 'covered'
        WHEN {_IS_VOLUNTARY} AND awareness_qty > 0 THEN 'awareness'
        ELSE 'observed'
    END""")
    inputs = (
        join_parent(without_catch, sampled, [*SCOPE, "category_code"], "left")
        .join(
            get_max_stored_adjustments(STRATUM, stored_adjustments, null_as="1"),
            "expansion_id",
            "left",
        )
        .withColumn("basis", basis)
        .selectExpr(
            "expansion_id",
            "category_code",
            "basis",
            "expansion_factor_qty AS old_factor",
            "coalesce(left_catch, 1) AS catch",
            "CASE basis WHEN 'scope' THEN reported_catch WHEN 'awareness' THEN 0 ELSE 1 END"
            " AS sample",
            "if(basis = 'awareness', awareness_qty, 0) AS awareness_qty",
            *(
                f"coalesce({name}, 1.000) AS {name}"
                for name in ADJUSTMENT_COLUMNS.values()
            ),
        )
    )
    return with_factor(inputs, "catch", "sample").drop(
        "catch", "sample", "awareness_qty"
    )


def compute_unpooled_factors(strata: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Return ``id``, ``awareness_qty`` and new ``expansion_factor_qty`` per unpooled stratum."""
    unpooled = strata.filter(_IS_UNPOOLED)
    columns = ("expansion_id", "factor", "true AS computed")
    with_catch = with_factor(gather_unpooled_inputs(unpooled, adjustments)).selectExpr(
        *columns
    )
    without_catch = estimate_factors_without_catch(strata, adjustments).selectExpr(
        *columns
    )
    return unpooled.join(
        with_catch.union(without_catch), "expansion_id", "left"
    ).selectExpr(
        "expansion_id AS id",
        "awareness_qty",
        "if(computed, factor, expansion_factor_qty) AS expansion_factor_qty",
    )


def outcomes(expansion: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Return every stratum's awareness, factor and maximum stored adjustments."""
    metrics = expansion.selectExpr(
        "id AS expansion_id", "category_code", "awareness_qty", "expansion_factor_qty"
    )
    return metrics.join(
        get_max_stored_adjustments(STRATUM, adjustments), "expansion_id", "left"
    )


def assign_insert_ids(ledger: DataFrame, last_id: int) -> DataFrame:
    """Assign surrogate keys above ``last_id`` to the inserted rows of an adjustment ledger."""
    merge_keys = ("expansion_id", "result_type_code")
    bucket = pmod(xxhash64(*merge_keys), lit(_ID_SERIES))
    rank = (
        row_number().over(Window.partitionBy(bucket).orderBy(*merge_keys)).cast("long")
    )
    inserted = ledger.filter("action = 'insert'")
    with_ids = inserted.withColumn(
        "id", (rank - 1) * _ID_SERIES + bucket + (last_id + 1)
    )
    return ledger.filter("action IS DISTINCT FROM 'insert'").unionByName(with_ids)


def report_changes(
    before: DataFrame, after: DataFrame, adjustment_ledger: DataFrame
) -> DataFrame:
    """Return old and new values for strata whose awareness, factor or adjustments changed."""

    def select_metrics(df: DataFrame, prefix: str, *extra_columns: str) -> DataFrame:
        renamed = (
            f"awareness_qty AS {prefix}_awareness",
            f"expansion_factor_qty AS {prefix}_factor",
        )
        return df.selectExpr("id AS expansion_id", *extra_columns, *renamed)

    metric_names = ["awareness", "factor", *ADJUSTMENT_COLUMNS.values()]
    return (
        select_metrics(before, "old", *SCOPE, "category_code")
        .join(select_metrics(after, "new"), "expansion_id")
        .join(old_and_new_adjustments(adjustment_ledger), "expansion_id", "left")
        .filter(
            " OR ".join(
                f"old_{name} IS DISTINCT FROM new_{name}" for name in metric_names
            )
        )
        .select(
            "expansion_id",
            *SCOPE,
            "category_code",
            *(f"{prefix}_{name}" for name in metric_names for prefix in ("old", "new")),
        )
    )
