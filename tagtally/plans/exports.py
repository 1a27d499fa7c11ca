"""Jobs that export results for submission, partitioned by run year.

Re-exporting overwrites the partitions it covers. An export directory contains only current rows, so
any reader can consume it; replaced data is retained alongside it (see ``YearPartitionedTable``).
"""

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import exports
from tagtally.session import run_concurrently
from tagtally.sources.files import resolve_output_dir
from tagtally.sources.formats import CSV
from tagtally.sources.tables import Tables
from tagtally.sources.year_tables import YearPartitionedTable, collect_run_years


def catch_sample_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one catch and sample record per stratum as CSV, and return the exported table.

    Records are written to ``catch_sample``. Strata with an unknown fishery or species can't be
    submitted; they are listed in ``left_out``.
    """
    tables = Tables(spark, data_dir)
    lookups = tables.several("fishery_lut", "species_lut")
    records = exports.build_catch_sample_records(
        tables.strata, tables["expansion_result"], *lookups
    )
    unmatched = exports.find_strata_without_codes(tables.strata, *lookups)
    output_root = resolve_output_dir(spark, output_dir)
    export = YearPartitionedTable(output_root / "catch_sample", records.schema, CSV)
    run_concurrently(
        spark,
        lambda: _overwrite_year_partitions(export, records, tables.strata),
        lambda: YearPartitionedTable(
            output_root / "left_out", unmatched.schema, CSV
        ).replace_all(unmatched),
    )
    return export.read()


def recovery_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each decoded recovery and its estimated number of tagged fish to ``recoveries``."""
    tables = Tables(spark, data_dir)
    lookups = tables.several("fishery_lut", "species_lut", "mark_lut")
    records = exports.build_recovery_records(
        tables["recovery_fish"], tables.strata, *lookups
    )
    export = YearPartitionedTable(
        resolve_output_dir(spark, output_dir) / "recoveries", records.schema
    )
    _overwrite_year_partitions(export, records, tables.strata)
    return export.read()


def _overwrite_year_partitions(
    export: YearPartitionedTable, records: DataFrame, strata: DataFrame
) -> None:
    """Overwrite the partition of every year with strata, clearing it if it has no new records."""
    export.replace_years(records, collect_run_years(strata) if export.exists() else ())
