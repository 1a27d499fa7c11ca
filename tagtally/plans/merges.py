"""Pipeline stages as standalone jobs, for repairing a single table after a correction.

Each job reads the stored tables, writes its updated target tables to ``output_dir``, and returns
the merge outcome per row. One job's ``output_dir`` can be the next one's ``data_dir``. Jobs that
generate ids or record history need a unique ``stamp`` when given an output or history directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtally.functions.stamps import RunStamp, resolve_stamp
from tagtally.operators import factors, findings, marks, pools, results
from tagtally.operators.adjustments import (
    POOL,
    STRATUM,
    AdjustmentLevel,
    merge_adjustments,
)
from tagtally.operators.counts import count_clip_classes, count_types
from tagtally.operators.ledgers import remaining
from tagtally.plans.publishing import publish_ledger
from tagtally.session import run_concurrently
from tagtally.sources.buckets import BUCKETED_TABLES, FLAT, TransformFn
from tagtally.sources.outputs import Build, JobOutput
from tagtally.sources.schemas import SCHEMAS
from tagtally.sources.tables import Tables


def result_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recount the fish per stratum and result type, and merge the counts into the results."""
    tables = Tables(spark, data_dir)
    input_tables = ["expansion", "recovery_fish", "expansion_result"]
    output = JobOutput(tables, output_dir, input_tables, "result_sync")
    counts = _materialize_counts(
        output, count_types(tables.strata, tables["recovery_fish"])
    )
    ledger = _merge(output, "expansion_result", results.merge_counts, counts)
    _publish(output, {"expansion_result": ledger}, checks={})
    return remaining(ledger).select(*SCHEMAS["expansion_result"].names, "action")


def checked_mark_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: RunStamp | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Recount the fish by adipose clip status, and merge the counts into the tags and marks."""
    tables = Tables(spark, data_dir)
    stamp = resolve_stamp(stamp, output_dir, history_dir)
    output, tags = _merge_tags(tables, output_dir, stamp)
    ledger = _merge(
        output, "checked_mark", partial(marks.merge_marks, stamp=stamp), tags
    )
    build_findings = partial(findings.of_marks, tags)
    _write(
        output, {"checked_tag": tags, "checked_mark": ledger}, {"marks": build_findings}
    )
    output.append_history(history_dir, stamp, marks.mark_history(ledger, stamp))
    output.finish()
    return remaining(ledger).selectExpr(
        "if(action = 'insert', NULL, id) AS stored_id",
        "if(tag_action = 'insert', NULL, checked_tag_id) AS stored_tag_id",
        "expansion_id",
        "adipose_clip_status_code",
        "fish_count",
        "action",
    )


def checked_mark_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: RunStamp | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Append to the history the before-image of every mark that a recount updates or deletes.

    A later ``checked_mark_sync`` with the same arguments applies the changes without re-appending.
    """
    tables = Tables(spark, data_dir)
    stamp = resolve_stamp(stamp, output_dir, history_dir)
    output, tags = _merge_tags(tables, output_dir, stamp)
    merge_fn = partial(marks.merge_marks, stamp=stamp)
    ledger = tables.layout.each_part(merge_fn, tables.as_laid_out("checked_mark"), tags)
    return output.append_history(history_dir, stamp, marks.mark_history(ledger, stamp))


def pool_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    set_begin: bool = False,
) -> DataFrame:
    """Aggregate pooled strata into their pools, skipping scopes with invalid pool references."""
    tables = Tables(spark, data_dir)
    input_tables = ["expansion", "pooled_expansion"]
    output = JobOutput(
        tables, output_dir, input_tables, "pool_sync", set_begin=set_begin
    )
    strata = tables.strata
    stored = tables["pooled_expansion"]
    status = output.report(
        "pool_status", lambda: pools.get_scope_status(strata, stored)
    )
    ledger = output.step(
        "ledger", lambda: pools.merge_pools(stored, strata, status, set_begin)
    )
    build_findings = partial(findings.of_pools, strata, stored)
    _publish(output, {"pooled_expansion": ledger}, {"pools": build_findings})
    return ledger.select(*SCHEMAS["pooled_expansion"].names, "edited")


def pooled_adjustment_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: RunStamp | None = None,
) -> DataFrame:
    """Derive each pool's adjustments from the stored results, and merge them into its table."""
    return _sync_adjustments(POOL, Tables(spark, data_dir), output_dir, stamp)


def stratum_adjustment_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: RunStamp | None = None,
) -> DataFrame:
    """Derive each unpooled stratum's adjustments, and merge them into the stored adjustments."""
    return _sync_adjustments(STRATUM, Tables(spark, data_dir), output_dir, stamp)


def result_purge_zero(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete and return the result rows of unpooled strata with no counted recoveries."""
    tables = Tables(spark, data_dir)
    input_tables = ["expansion", "expansion_result"]
    output = JobOutput(tables, output_dir, input_tables, "result_purge_zero")

    def purge(stored: DataFrame, totals: DataFrame) -> DataFrame:
        initial_ledger = results.init_result_ledger(stored)
        return results.purge_uncounted(
            initial_ledger, totals, aligned=tables.layout is not FLAT
        )

    ledger = _merge(
        output,
        "expansion_result",
        purge,
        _compute_stratum_totals(tables, tables.strata),
    )
    _publish(output, {"expansion_result": ledger}, checks={})
    return ledger.filter("action = 'delete'").select(*SCHEMAS["expansion_result"].names)


def factor_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each stratum's capped factor from the stored pools and adjustments, and store it."""
    tables = Tables(spark, data_dir)
    output = JobOutput(
        tables, output_dir, ["expansion", *factors.INPUT_TABLES], "factor_update"
    )

    def build_ledger() -> DataFrame:
        inputs = factors.gather_inputs(
            tables.strata, *tables.several(*factors.INPUT_TABLES)
        )
        initial_ledger = factors.init_stratum_ledger(tables["expansion"])
        return factors.drop_static_columns(
            factors.merge_factors(initial_ledger, inputs)
        )

    ledger = output.stratum_ledger("ledger", build_ledger, tables.layout)
    build_findings = partial(
        findings.of_factors, tables.strata, tables["pooled_expansion"], ledger
    )
    _publish(output, {"expansion": ledger}, {"factors": build_findings})
    return ledger.selectExpr(
        "id AS expansion_id",
        "old_expansion_factor_qty AS old_factor",
        "expansion_factor_qty AS new_factor",
        "action = 'update' AS changed",
    )


def snout_count_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each stratum's snout count to match the total of its stored results."""
    tables = Tables(spark, data_dir)
    input_tables = ["expansion", "expansion_result"]
    output = JobOutput(tables, output_dir, input_tables, "snout_count_update")
    initial_ledger = factors.init_stratum_ledger(tables["expansion"])
    totals = tables.layout.reduced(
        results.result_totals, tables.as_laid_out("expansion_result")
    )
    merged = factors.merge_snout_counts(initial_ledger, totals)
    ledger = output.stratum_ledger(
        "ledger", lambda: factors.drop_static_columns(merged), tables.layout
    )
    _publish(output, {"expansion": ledger}, checks={})
    return ledger.selectExpr(
        "id AS expansion_id",
        "old_snout_count AS old_snouts",
        "result_total",
        "snout_count",
        "action = 'update' AS changed",
    )


def _materialize_counts(output: JobOutput, counts: DataFrame) -> DataFrame:
    """Materialize counts for a bucketed merge, which reads them by bucket and again for hot strata."""
    layout = output.tables.layout
    return counts if layout is FLAT else output.step("counts", lambda: counts, layout)


def _compute_stratum_totals(tables: Tables, strata: DataFrame) -> DataFrame:
    stored = tables.as_laid_out("expansion_result")
    return tables.layout.each_part(results.stratum_totals, strata, stored)


def _merge(
    output: JobOutput, table: str, merge_fn: TransformFn, source: DataFrame
) -> DataFrame:
    layout = output.tables.layout if table in BUCKETED_TABLES else FLAT
    return output.merge(
        f"{table}_ledger", layout, merge_fn, output.tables.as_laid_out(table), source
    )


def _merge_tags(
    tables: Tables, output_dir: str | None, stamp: RunStamp
) -> tuple[JobOutput, DataFrame]:
    input_tables = [
        "expansion",
        "recovery_fish",
        "mark_lut",
        "checked_tag",
        "checked_mark",
    ]
    output = JobOutput(
        tables, output_dir, input_tables, "checked_mark_sync", stamp=stamp
    )
    counts = count_clip_classes(
        tables.strata, tables["recovery_fish"], tables["mark_lut"]
    )
    merge_fn = partial(marks.merge_tags, stamp=stamp)
    return output, _merge(
        output, "checked_tag", merge_fn, _materialize_counts(output, counts)
    )


def _sync_adjustments(
    level: AdjustmentLevel,
    tables: Tables,
    output_dir: str | None,
    stamp: RunStamp | None,
) -> DataFrame:
    stamp = resolve_stamp(stamp, output_dir)
    input_tables = ["expansion", "expansion_result", level.table]
    output = JobOutput(
        tables, output_dir, input_tables, f"{level.table}_sync", stamp=stamp
    )
    totals = _compute_stratum_totals(tables, tables.strata.filter(level.strata))
    ledger = _merge(
        output, level.table, partial(merge_adjustments, level, stamp=stamp), totals
    )
    build_findings = partial(findings.of_adjustments, level, ledger)
    _publish(
        output, {level.table: ledger}, {f"{level.name}_adjustments": build_findings}
    )
    return remaining(ledger).selectExpr(
        "if(action = 'insert', NULL, id) AS stored_id",
        level.key,
        "result_type_code",
        "adjustment_qty",
        "action",
    )


def _publish(
    output: JobOutput, ledgers: dict[str, DataFrame], checks: dict[str, Build]
) -> None:
    _write(output, ledgers, checks)
    output.finish()


def _write(
    output: JobOutput, ledgers: dict[str, DataFrame], checks: dict[str, Build]
) -> None:
    """Write the updated table for each ledger and the findings of each check concurrently."""
    run_concurrently(
        output.spark,
        *(partial(output.findings, stage, build) for stage, build in checks.items()),
        *(
            partial(publish_ledger, output, table, ledger)
            for table, ledger in ledgers.items()
        ),
    )
