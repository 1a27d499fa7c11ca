"""One-time jobs that partition or bucket tables. Subsequent jobs preserve their input layout."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtally.operators.joins import (
    LEAST_HOT_ROWS,
    input_bytes,
    join_parent,
    shuffle_tasks,
)
from tagtally.operators.scopes import with_partition_year
from tagtally.session import run_concurrently
from tagtally.sources.buckets import BUCKETED_TABLES, Bucketing, bucketed_columns
from tagtally.sources.files import materialize
from tagtally.sources.outputs import JobOutput
from tagtally.sources.pool_index import build_pool_index
from tagtally.sources.schemas import UPDATED_COLUMNS, with_run_year
from tagtally.sources.tables import Tables
from tagtally.sources.year_tables import YearPartitionedTable

BUCKET_BYTES = 128 << 20


def split_by_year(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Copy the growing tables into run-year partitions, and return the row count per partition.

    A scoped run then reads only the partitions it needs, and jobs rewrite only those they change.
    """
    tables = Tables(spark, data_dir)
    table_names = ["recovery_fish", *UPDATED_COLUMNS]
    output = JobOutput(tables, output_dir, table_names, "split_by_year")
    partition_metadata = {name: tables.filing(name) for name in table_names}

    def partition_table(name: str) -> DataFrame:
        table = YearPartitionedTable(
            output.root / f"{name}.parquet", with_run_year(name)
        )
        if not table.exists():
            df = with_partition_year(
                name, _with_stratum_id(tables, name), tables["expansion"]
            )
            table.create(df, **partition_metadata[name])
        if name == "expansion":
            build_pool_index(table)
        year_counts = table.read().groupBy("run_year").count()
        return year_counts.selectExpr(
            f"'{name}' AS table_name", "run_year", "count AS row_count"
        )

    counts = run_concurrently(
        spark, *(partial(partition_table, name) for name in table_names)
    )
    output.finish()
    return reduce(DataFrame.unionByName, counts)


def bucket_by_stratum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write bucketed copies of the strata and their child tables, and return row counts per table.

    Full runs can then merge these tables without shuffling them. Hot strata, with more than half an
    average bucket's rows, are stored separately; ``hot_rows`` counts their rows. The default is one
    bucket per shuffle partition, or more if the largest table needs them. ``recovery_fish`` is not
    bucketed, since it is aggregated before any shuffle.
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(
        tables, output_dir, BUCKETED_TABLES, "bucket_by_stratum", buckets=buckets
    )
    max_bytes = max(input_bytes(tables[name]) for name in BUCKETED_TABLES)
    buckets = buckets or max(
        shuffle_tasks(tables.strata), math.ceil(max_bytes / BUCKET_BYTES)
    )
    child_tables = {
        name: _with_stratum_id(tables, name) for name in BUCKETED_TABLES[1:]
    }
    layout = Bucketing(buckets, _find_hot_strata(list(child_tables.values()), buckets))

    def write_bucketed(name: str) -> DataFrame:
        df = (
            layout.flagged(child_tables[name]) if name in child_tables else tables[name]
        )
        written = output.table(name, lambda: df, layout)
        return written.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count_if({'hot' if 'hot' in written.columns else 'false'}) AS hot_rows",
        )

    counts = run_concurrently(
        spark, *(partial(write_bucketed, name) for name in BUCKETED_TABLES)
    )
    output.finish()
    return reduce(DataFrame.unionByName, counts)


def _with_stratum_id(tables: Tables, name: str) -> DataFrame:
    if name != "checked_mark":
        return tables[name]
    tags = tables["checked_tag"].selectExpr("id AS checked_tag_id", "expansion_id")
    marks = join_parent(tables[name], tags, "checked_tag_id", "left")
    return marks.select(*bucketed_columns(name, tables[name].columns))


def _find_hot_strata(
    child_tables: list[DataFrame], buckets: int
) -> tuple[str | None, ...]:
    """Collect the ids of strata that would skew a bucket. There are fewer than ``2 * buckets``."""
    ids = reduce(DataFrame.union, (df.select("expansion_id") for df in child_tables))
    row_counts = materialize(ids.groupBy("expansion_id").count())
    total = row_counts.agg(F.sum("count")).first()[0] or 0
    hot_strata = row_counts.filter(
        col("count") > max(total // (2 * buckets), LEAST_HOT_ROWS)
    )
    return tuple(row.expansion_id for row in hot_strata.sort("expansion_id").collect())
