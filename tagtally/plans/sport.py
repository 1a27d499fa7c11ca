"""Jobs for sport fisheries with voluntary tag returns.

These are not part of the expansion run, because their results depend on assumptions about anglers
that a biologist should review first. To apply them after a run, chain ``awareness_factors``,
``companion_sport_adjustments``, ``merges.factor_update`` and ``voluntary_sport_factors``; each
writes its report and one updated table. If sport strata are stored in separate tables,
``sport_run`` performs all of these steps in one job.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.codes import AWARENESS_FISHERIES
from tagtally.functions.stamps import RunStamp, resolve_stamp
from tagtally.operators import findings, sport
from tagtally.operators.adjustments import STRATUM, merge_adjustments
from tagtally.operators.factors import update_by_id
from tagtally.operators.ledgers import remaining
from tagtally.plans.publishing import publish_table
from tagtally.session import run_concurrently
from tagtally.sources.outputs import JobOutput
from tagtally.sources.schemas import SPORT_SCHEMAS
from tagtally.sources.tables import Tables, as_strata

LEAST_EXPECTED_TAGS = 10.0


def sport_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fishery_codes: Sequence[str] = AWARENESS_FISHERIES,
    least_expected: float = LEAST_EXPECTED_TAGS,
) -> DataFrame:
    """Update awareness, adjustments and factors in the sport tables, and return stratum outcomes.

    Only unpooled strata of the given fisheries change. The updated ``sport_expansion`` and
    ``sport_adjustment`` tables are written to ``output_dir``, along with the ``awareness``,
    ``changes`` and ``findings`` reports. The job is idempotent when rerun on its own output.
    """
    tables = Tables(spark, data_dir)
    input_tables = [*SPORT_SCHEMAS, "fishery_lut"]
    output = JobOutput(
        tables,
        output_dir,
        input_tables,
        "sport_run",
        fisheries=fishery_codes,
        least=least_expected,
    )
    expansion, results, stored_adjustments, fishery_lut = (
        tables[name] for name in input_tables
    )

    def get_sport_strata(df: DataFrame) -> DataFrame:
        return sport.select_sport_strata(as_strata(df), fishery_lut, fishery_codes)

    def build_adjustment_ledger() -> DataFrame:
        max_id = stored_adjustments.agg(F.max("id")).first()[0] or 0
        merged = output.step(
            "merged",
            lambda: merge_adjustments(STRATUM, stored_adjustments, totals, None),
        )
        return sport.assign_insert_ids(merged, max_id)

    estimates = output.report(
        "awareness",
        lambda: sport.estimate_awareness(
            get_sport_strata(expansion), results, least_expected
        ),
    )
    strata_with_awareness = output.step(
        "strata", lambda: get_sport_strata(sport.with_awareness(expansion, estimates))
    )
    totals = output.step(
        "totals",
        lambda: sport.compute_totals_with_companions(strata_with_awareness, results),
    )
    ledger = output.step("ledger", build_adjustment_ledger)
    adjustments = remaining(ledger).select(*stored_adjustments.columns)
    updates = output.step(
        "factors",
        lambda: sport.compute_unpooled_factors(strata_with_awareness, adjustments),
    )
    build_findings = partial(findings.of_adjustments, STRATUM, ledger)
    published_expansion, *_ = run_concurrently(
        spark,
        partial(
            output.table, "sport_expansion", lambda: update_by_id(expansion, updates)
        ),
        partial(output.table, "sport_adjustment", lambda: adjustments),
        partial(
            output.report,
            "changes",
            lambda: sport.report_changes(expansion, updates, ledger),
        ),
        partial(output.findings, "stratum_adjustments", build_findings),
    )
    output.finish()
    return sport.outcomes(published_expansion, adjustments)


def awareness_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fishery_codes: Sequence[str] = AWARENESS_FISHERIES,
    least_expected: float = LEAST_EXPECTED_TAGS,
) -> DataFrame:
    """Estimate anglers' voluntary return rate for tagged fish in the unsampled sport catch."""
    tables = Tables(spark, data_dir)
    input_tables = ["expansion", "expansion_result", "fishery_lut"]
    output = JobOutput(
        tables,
        output_dir,
        input_tables,
        "awareness",
        fisheries=fishery_codes,
        least=least_expected,
    )
    strata = sport.select_sport_strata(
        tables.strata, tables["fishery_lut"], fishery_codes
    )
    estimates = output.report(
        "awareness",
        lambda: sport.estimate_awareness(
            strata, tables["expansion_result"], least_expected
        ),
    )
    publish_table(
        output, "expansion", sport.with_awareness(tables["expansion"], estimates)
    )
    output.finish()
    return estimates


def companion_sport_adjustments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fishery_codes: Sequence[str] = AWARENESS_FISHERIES,
    stamp: RunStamp | None = None,
) -> DataFrame:
    """Derive adjustments from sampled and voluntary tags for sport strata with awareness > 0."""
    tables = Tables(spark, data_dir)
    stamp = resolve_stamp(stamp, output_dir)
    input_tables = ["expansion", "expansion_result", "fishery_lut", STRATUM.table]
    output = JobOutput(
        tables,
        output_dir,
        input_tables,
        "sport_adjustments",
        fisheries=fishery_codes,
        stamp=stamp,
    )
    strata = sport.select_sport_strata(
        tables.strata, tables["fishery_lut"], fishery_codes
    )
    stored_adjustments = tables[STRATUM.table]
    results = tables["expansion_result"]
    totals = output.step(
        "totals",
        lambda: sport.compute_totals_with_companions(strata, results).filter(
            "awareness_qty > 0"
        ),
    )
    ledger = merge_adjustments(STRATUM, stored_adjustments, totals, stamp)
    publish_table(output, STRATUM.table, remaining(ledger))
    report = output.report(
        "sport_adjustments",
        lambda: sport.compare_with_stored(totals, stored_adjustments),
    )
    output.finish()
    return report


def voluntary_sport_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fishery_codes: Sequence[str] = AWARENESS_FISHERIES,
) -> DataFrame:
    """Set the factors of the sport strata that a run can't expand because they have no catch."""
    tables = Tables(spark, data_dir)
    input_tables = ["expansion", STRATUM.table, "fishery_lut"]
    output = JobOutput(
        tables, output_dir, input_tables, "sport_factors", fisheries=fishery_codes
    )
    strata = sport.select_sport_strata(
        tables.strata, tables["fishery_lut"], fishery_codes
    )
    estimates = output.report(
        "sport_factors",
        lambda: sport.estimate_factors_without_catch(strata, tables[STRATUM.table]),
    )
    factors = estimates.selectExpr(
        "expansion_id AS id", "factor AS expansion_factor_qty"
    )
    publish_table(output, "expansion", update_by_id(tables["expansion"], factors))
    output.finish()
    return estimates
