"""Remove stored rows that fail the data quality checks, so that a run starts from valid data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import repairs
from tagtally.operators.ledgers import changes
from tagtally.plans.publishing import publish_ledger
from tagtally.session import run_concurrently
from tagtally.sources.outputs import JobOutput
from tagtally.sources.schemas import MERGE_KEYS
from tagtally.sources.tables import Tables


def stored_table_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orphaned, invalid and duplicate results, tags, marks and adjustments.

    The merges leave such rows in place. Rows are deduplicated by parent and code, keeping the
    largest value, and tag deletes cascade to their marks. The five updated tables are written to
    ``output_dir``, and the removed rows to ``quarantine/<table>`` with all their columns and a
    ``reason``. The removed rows are also returned. The repair is idempotent.
    """
    tables = Tables(spark, data_dir)
    input_tables = ["expansion", "pooled_expansion", *MERGE_KEYS]
    output = JobOutput(tables, output_dir, input_tables, "stored_table_repair")
    ledgers: dict[str, DataFrame] = {}

    def plan_repairs(table: str, parents: DataFrame) -> None:
        flagged_df = output.step(
            table, lambda: repairs.screen(table, tables[table], parents)
        )
        resolved_df = output.step(
            f"best_{table}", lambda: repairs.resolve_duplicates(table, flagged_df)
        )
        ledgers[table] = repairs.build_repair_ledger(table, flagged_df, resolved_df)

    def plan_tag_and_mark_repairs() -> None:
        plan_repairs("checked_tag", tables["expansion"])
        plan_repairs("checked_mark", ledgers["checked_tag"])

    def quarantine_rows(table: str) -> DataFrame:
        removed_df = changes(ledgers[table]).select(*tables[table].columns, "reason")
        return repairs.normalize_removed_rows(
            table, output.quarantine(table, lambda: removed_df)
        )

    run_concurrently(
        spark,
        plan_tag_and_mark_repairs,
        partial(plan_repairs, "expansion_result", tables["expansion"]),
        partial(plan_repairs, "expansion_adjustment", tables["expansion"]),
        partial(plan_repairs, "pooled_adjustment", tables["pooled_expansion"]),
    )
    task_results = run_concurrently(
        spark,
        *(partial(quarantine_rows, table) for table in MERGE_KEYS),
        *(partial(publish_ledger, output, *entry) for entry in ledgers.items()),
    )
    output.finish()
    return reduce(DataFrame.unionByName, task_results[: len(MERGE_KEYS)])
