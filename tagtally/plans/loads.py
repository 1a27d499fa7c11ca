"""Jobs that ingest new strata and fish into tables partitioned by run year.

``output_dir`` is a directory of tables, so it can be used as the ``data_dir`` of any job.
Invalid rows are written to its ``quarantine/<table>`` subdirectory with their ``outcome``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType

from tagtally.codes import SCOPE
from tagtally.functions.stamps import as_utc
from tagtally.operators.audits import validate_fish
from tagtally.operators.counts import count_types
from tagtally.operators.joins import join_parent, prefilter
from tagtally.operators.ledgers import remaining
from tagtally.operators.results import get_changed_counts, merge_counts
from tagtally.operators.scopes import with_partition_year
from tagtally.session import run_concurrently
from tagtally.sources.files import Location, materialize, resolve_output_dir
from tagtally.sources.formats import CSV
from tagtally.sources.schemas import SCHEMAS, extend_schema, with_run_year
from tagtally.sources.tables import Tables
from tagtally.sources.year_tables import (
    YearPartitionedTable,
    build_year_filter,
    collect_run_years,
)

DEFAULT_SINCE = datetime(2022, 1, 1)


def strata_load(
    spark: SparkSession, dump_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV dump of ``expansion``, overwrite the years it covers, and return the stored table.

    The dump uses the ``formats.CSV`` dialect, with true/false booleans and ISO timestamps.
    Records that are malformed or missing their id or scope are quarantined. The load fails if a
    file's header doesn't match the schema.
    """
    reader = CSV.reader(spark, extend_schema("expansion", raw_record=StringType()))
    parsed = reader.load(
        dump_dir, mode="PERMISSIVE", columnNameOfCorruptRecord="raw_record"
    )
    missing_key = " OR ".join(f"{name} IS NULL" for name in ("id", *SCOPE))
    outcome = expr(
        f"if(raw_record IS NOT NULL, 'malformed', if({missing_key}, 'no_key', 'ok'))"
    )
    validated = parsed.withColumn("outcome", outcome)

    output_root = resolve_output_dir(spark, output_dir)
    table = YearPartitionedTable(
        output_root / "expansion.parquet", SCHEMAS["expansion"]
    )
    quarantine = YearPartitionedTable(
        output_root / "quarantine/expansion", validated.schema
    )
    accepted_dir, rejected_dir = _write_by_outcome(validated, output_root)
    quarantine.adopt(rejected_dir, years=None)
    table.adopt(accepted_dir, years=())
    return table.read()


def recovery_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the fish against strata and lookups, store valid rows and quarantine the rest.

    Each load fully overwrites the previous one. Returns the validation outcome of every row.
    """
    tables = Tables(spark, data_dir)
    validated = validate_fish(
        tables["recovery_fish"],
        tables.strata,
        tables["result_type_lut"],
        tables["mark_lut"],
    )
    output_root = resolve_output_dir(spark, output_dir)
    table = YearPartitionedTable(
        output_root / "recovery_fish.parquet", validated.schema
    )
    quarantine = YearPartitionedTable(
        output_root / "quarantine/recovery_fish", validated.schema
    )
    accepted_dir, rejected_dir = _write_by_outcome(validated, output_root)
    quarantine.adopt(rejected_dir, years=None)
    table.adopt(accepted_dir, years=None, strata=tables.strata_digests())
    loaded = table.read().unionByName(quarantine.read())
    return loaded.select(
        "recovery_id", "expansion_id", "result_type_code", "run_year", "outcome"
    )


def incremental_recount(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = DEFAULT_SINCE,
) -> DataFrame:
    """Recount the strata with fish entered at or after ``since``, and return the changed counts.

    Results are maintained in ``output_dir``, partitioned by run year, and only changed partitions
    are rewritten. The first run initializes them from ``data_dir``. An affected stratum's rows are
    looked up in all partitions, and move to its run year if it is new or has been corrected.
    """
    tables = Tables(spark, data_dir)
    results = YearPartitionedTable(
        resolve_output_dir(spark, output_dir) / "expansion_result.parquet",
        with_run_year("expansion_result"),
    )

    def ensure_results_table() -> None:
        results.recover()
        if not results.exists():
            inputs = tables.several("expansion_result", "expansion")
            initial_results = with_partition_year("expansion_result", *inputs)
            results.create(initial_results, strata=tables.strata_digests())

    def find_affected_strata() -> DataFrame:
        new_fish = tables["recovery_fish"].filter(
            col("create_datetime") >= as_utc(since)
        )
        stratum_years = tables.strata.select("expansion_id", "run_year")
        affected_ids = new_fish.select("expansion_id").distinct()
        return materialize(
            stratum_years.join(affected_ids, "expansion_id", "left_semi")
        )

    _, affected = run_concurrently(spark, ensure_results_table, find_affected_strata)
    fish = prefilter(
        tables.of_years("recovery_fish", collect_run_years(affected)),
        affected,
        "expansion_id",
    )
    counts = count_types(affected, fish, "run_year").withColumn(
        "filed_year", col("run_year")
    )
    stored = results.read()
    matched = join_parent(
        stored.withColumnRenamed("run_year", "filed_year"), affected, "expansion_id"
    )
    ledger = materialize(merge_counts(matched, counts, "run_year", "filed_year"))

    changes = ledger.filter("action <> 'keep' OR filed_year IS DISTINCT FROM run_year")
    if year_pairs := changes.select("filed_year", "run_year").distinct().collect():
        changed_years = {year for pair in year_pairs for year in pair}
        unaffected = join_parent(
            stored.filter(build_year_filter(changed_years)),
            affected,
            "expansion_id",
            "left_anti",
        )
        merged = (
            remaining(ledger)
            .filter(build_year_filter(changed_years))
            .select(*stored.columns)
        )
        # Invalidate a partition's digest if rows moved out: it no longer holds all of those strata.
        stale_years = {
            str(old_year) for old_year, new_year in year_pairs if old_year != new_year
        }
        digests = results.layout().get("strata", {})
        valid_digests = {
            year: digest for year, digest in digests.items() if year not in stale_years
        }
        results.replace_years(
            merged.unionByName(unaffected), changed_years, strata=valid_digests
        )
    return get_changed_counts(ledger, "run_year")


def _write_by_outcome(
    validated: DataFrame, output_root: Location
) -> tuple[Location, Location]:
    """Write accepted and rejected rows to two year-partitioned staging directories in one pass."""
    staging_dir = output_root.new_temporary_folder() / "rows"
    flagged = validated.withColumn("accepted", expr("outcome = 'ok'"))
    partition_cols = ("accepted", "run_year")
    flagged.hint("rebalance", *partition_cols).write.partitionBy(
        *partition_cols
    ).parquet(staging_dir.path)
    return staging_dir / "accepted=true", staging_dir / "accepted=false"
