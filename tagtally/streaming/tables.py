"""Output table definitions for the streaming jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tagtally.codes import ENTRY_ORDER, SCOPE
from tagtally.sources.files import Location, resolve_output_dir
from tagtally.sources.outputs import claim_output_dir
from tagtally.sources.tables import STARTED_FILE, Tables
from tagtally.streaming.targets import (
    TableSpec,
    UpsertTable,
    merge_by_aggregation,
    merge_by_replacement,
)

WEEKLY_KEY_COLUMNS = ("week_start", "fishery_id", "species_id")


def summed(key: Sequence[str], counts: DataFrame) -> DataFrame:
    """Group by ``key`` and sum all remaining columns."""
    sums = (
        expr(f"sum({name}) AS {name}") for name in counts.columns if name not in key
    )
    return counts.groupBy(*key).agg(*sums)


def latest_entries(records: DataFrame) -> DataFrame:
    """Return the latest record for each recovery, with ``entries`` summed over all its records."""
    return (
        records.groupBy("recovery_id")
        .agg(
            F.max(struct(*ENTRY_ORDER)).alias("latest"), expr("sum(entries) AS entries")
        )
        .select("recovery_id", "latest.*", "entries")
    )


TABLE_SPECS = {
    "results": TableSpec(
        "expansion_id string, result_type_code bigint, recovery_count bigint, refreshed boolean",
        merge_by_replacement("expansion_id", "result_type_code"),
    ),
    "factors": TableSpec(
        """expansion_id string, fish bigint, adj8 decimal(7, 3), adj3 decimal(7, 3),
        adj4 decimal(7, 3), factor decimal(6, 2)""",
        merge_by_replacement("expansion_id"),
    ),
    "mark_classes": TableSpec(
        """run_year int, fishery_id string, species_id string, clipped bigint, not_clipped bigint,
        clip_unknown bigint, undeterminable bigint, unclassed bigint""",
        merge_by_aggregation(partial(summed, SCOPE), *SCOPE),
    ),
    "weeks": TableSpec(
        """week_start date, fishery_id string, species_id string, fish bigint, decoded bigint,
        late bigint""",
        merge_by_aggregation(partial(summed, WEEKLY_KEY_COLUMNS), *WEEKLY_KEY_COLUMNS),
    ),
    "recoveries": TableSpec(
        """recovery_id bigint, expansion_id string, result_type_code bigint, tag_code string,
        create_datetime timestamp, entries bigint""",
        merge_by_aggregation(latest_entries, "recovery_id"),
    ),
}


def claim_table(spec_name: str, tables: Tables, output_dir: str | None) -> UpsertTable:
    """Claim the output directory and return its table. Fails if another stream has used it."""
    root = resolve_output_dir(tables.spark, output_dir)
    claim_output_dir(
        root, {"layout": spec_name, "source": tables.paths["recovery_fish"]}
    )
    return UpsertTable(root, TABLE_SPECS[spec_name])


def open_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Open a stream's output table for reading."""
    root = Location(spark, output_dir)
    return UpsertTable(root, TABLE_SPECS[(root / STARTED_FILE).read_json()["layout"]])
