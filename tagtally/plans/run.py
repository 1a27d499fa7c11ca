"""Entry points for the expansion pipeline: full runs, scoped runs and dry runs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtally.codes import Scope
from tagtally.functions.stamps import RunStamp, resolve_stamp
from tagtally.operators import estimates, snapshots
from tagtally.operators.ledgers import count_actions, changes, remaining
from tagtally.plans.phases import MARK_TABLES, ExpansionRun, Forecast
from tagtally.plans.selection import DEFAULT_SCOPES, STALE_SCOPES, build_scope_selection
from tagtally.session import run_concurrently
from tagtally.sources.files import resolve_output_dir
from tagtally.sources.outputs import read_mark_history
from tagtally.sources.tables import Tables, as_strata


def expansion_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: RunStamp | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline for all years, fisheries and species, and return each stratum's outcome.

    The seven updated tables and the reports are written to ``output_dir``, which can serve as the
    next run's ``data_dir``. Pass the same ``history_dir`` to every run to keep a single mark
    history. If either directory is set, the run requires a unique ``stamp``. To resume after a
    failure, call this again with the same arguments.
    """
    run = ExpansionRun(spark, data_dir, output_dir, stamp, history_dir=history_dir)
    return run.execute().outcomes()


def expansion_run_scoped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    stamp: RunStamp | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline for the given scopes, passing all other rows through unchanged.

    For tables partitioned by ``split_by_year``, only the scopes' years are read and written.
    """
    run = ExpansionRun(
        spark, data_dir, output_dir, stamp, build_scope_selection(scopes), history_dir
    )
    return run.execute().outcomes()


def expansion_run_stale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: RunStamp | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline for scopes with stale counts, skipping those that are up to date.

    Scopes that share a pool with a stale one are run too, so no pool gets a partial total.
    """
    run = ExpansionRun(spark, data_dir, output_dir, stamp, STALE_SCOPES, history_dir)
    return run.execute().outcomes()


def expansion_run_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: str = "recount",
    stamp: RunStamp | None = None,
) -> DataFrame:
    """Simulate failure recovery: stop a run midway, restart it, and count the published rows.

    Missing or duplicate writes would show in each stratum's result, tag, mark and history counts.
    """
    stamp = resolve_stamp(stamp, output_dir)
    run_dir = resolve_output_dir(spark, output_dir).path
    ExpansionRun(spark, data_dir, run_dir, stamp).execute(stop_after)
    run = ExpansionRun(spark, data_dir, run_dir, stamp).execute()
    published = Tables(spark, run_dir)
    return snapshots.stratum_row_counts(
        {
            table: published[table]
            for table in ("expansion", "expansion_result", *MARK_TABLES)
        },
        read_mark_history(spark, run.history_dir),
        earlier_tags=run.tables["checked_tag"],
    )


def expansion_dry_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scopes: Sequence[Scope] | None = None,
    stamp: RunStamp | None = None,
) -> DataFrame:
    """Count a run's inserts, updates and deletes per table without applying them.

    The changed rows are written to ``reports/planned_<table>``. A real run with the same arguments
    and ``output_dir`` publishes exactly this plan without recomputing it.
    """
    run = ExpansionRun(
        spark, data_dir, output_dir, stamp, build_scope_selection(scopes)
    )
    run.execute(stop_after="expand")
    run_concurrently(
        spark,
        *(
            partial(run.output.report, f"planned_{table}", partial(changes, ledger))
            for table, ledger in run.ledgers.items()
        ),
    )
    return count_actions(run.ledgers)


def change_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scopes: Sequence[Scope] | None = None,
) -> DataFrame:
    """Report the strata a run would change: old and new snout counts, factors and adjustments."""
    forecast = Forecast(spark, data_dir, output_dir, build_scope_selection(scopes))
    ledgers = (
        forecast.ledgers[table] for table in ("expansion", "expansion_adjustment")
    )
    return forecast.output.report("changes", lambda: snapshots.report_changes(*ledgers))


def after_snapshot(
    spark: SparkSession, data_dir: str, scopes: Sequence[Scope] | None = None
) -> DataFrame:
    """Preview the post-run snapshot of every stratum's metrics and result total."""
    ledgers = Forecast(spark, data_dir, selection=build_scope_selection(scopes)).ledgers
    adjustments = remaining(ledgers["expansion_adjustment"])
    return snapshots.snapshot(
        as_strata(ledgers["expansion"]), adjustments, "result_total"
    )


def estimate_impact(
    spark: SparkSession, data_dir: str, scopes: Sequence[Scope] | None = None
) -> DataFrame:
    """Compute how much a run would change each scope's published estimate of tagged fish."""
    forecast = Forecast(spark, data_dir, selection=build_scope_selection(scopes))
    return estimates.compare_old_and_new_estimates(
        as_strata(forecast.ledgers["expansion"]), forecast.counts
    )
