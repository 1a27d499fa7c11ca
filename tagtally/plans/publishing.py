"""Write updated tables in their input layout: flat, bucketed or partitioned by year."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tagtally.operators.factors import apply_stratum_ledger
from tagtally.operators.ledgers import changes, remaining
from tagtally.operators.scopes import with_partition_year
from tagtally.plans.selection import TableSubset
from tagtally.sources.buckets import BUCKETED_TABLES, Bucketing, bucketed_columns
from tagtally.sources.outputs import JobOutput
from tagtally.sources.pool_index import build_pool_index
from tagtally.sources.schemas import SCHEMAS, with_run_year
from tagtally.sources.year_tables import (
    YearPartitionedTable,
    build_year_filter,
    exclude_dirs,
    collect_run_years,
    year_folder,
)

Years = list[int | None]


def publish_ledger(
    output: JobOutput, table: str, ledger: DataFrame, excerpt: TableSubset | None = None
) -> None:
    """Apply a ledger to a table, or to the subset in ``excerpt``, and write the updated table.

    For a year-partitioned table, only partitions with changes are written. The new table
    references the unchanged partitions in place instead of copying them.
    """
    if excerpt and table in excerpt.whole:
        excerpt = None
    if table == "expansion":
        df = apply_stratum_ledger(
            excerpt.inside[table] if excerpt else output.tables[table], ledger
        )
    else:
        df = remaining(ledger)

    def get_changed_years() -> Years:
        if table == "expansion" and output.years_of_changed_strata is not None:
            return output.years_of_changed_strata
        return collect_run_years(
            _assign_year_partitions(output, table, changes(ledger), excerpt)
        )

    publish_table(output, table, df, excerpt, get_changed_years)


def publish_table(
    output: JobOutput,
    table: str,
    df: DataFrame,
    excerpt: TableSubset | None = None,
    get_changed_years: Callable[[], Years] | None = None,
) -> None:
    """Write an updated table like ``publish_ledger``, but from its final rows instead of a ledger.

    Mark rows must include ``expansion_id``. Strata must keep their ids, years and pools, because
    these determine how all other rows are partitioned.
    """
    tables = output.tables
    if tables.by_year(table):
        _publish_year_partitions(output, table, df, excerpt, get_changed_years)
    elif table in BUCKETED_TABLES and isinstance(tables.layout, Bucketing):
        _publish_buckets(output, table, df, excerpt)
    else:
        df = df.select(*SCHEMAS[table].names)
        if excerpt:
            df = df.unionByName(excerpt.outside(table, tables[table]))
        output.table(table, lambda: df)


def _publish_buckets(
    output: JobOutput, table: str, df: DataFrame, excerpt: TableSubset | None
) -> None:
    layout = output.tables.layout
    if table != "expansion":
        df = layout.flagged(df)
    df = df.select(
        *bucketed_columns(table, SCHEMAS[table].names), *{"hot"} & {*df.columns}
    )
    if excerpt:
        unselected_df = excerpt.outside(table, output.tables.as_laid_out(table))
        df = layout.aligned(df).unionByName(unselected_df)
    output.table(table, lambda: df, layout)


def _publish_year_partitions(
    output: JobOutput,
    table: str,
    df: DataFrame,
    excerpt: TableSubset | None,
    get_changed_years: Callable[[], Years] | None,
) -> None:
    tables = output.tables
    source = output.tables.by_year(table)
    target = YearPartitionedTable(
        output.root / f"{table}.parquet", with_run_year(table)
    )

    def write_partitions(years: Years) -> None:
        output_df = _assign_year_partitions(output, table, df, excerpt).filter(
            build_year_filter(years)
        )
        if excerpt:
            output_df = output_df.unionByName(
                excerpt.outside(table, source.read().filter(build_year_filter(years)))
            )
        unchanged_dirs = exclude_dirs(source.folders(), set(map(year_folder, years)))
        target.create(output_df, **source.layout() | {"elsewhere": unchanged_dirs})

    # If strata have moved since the table was partitioned, unchanged rows may have to move too.
    if not target.exists():
        if get_changed_years and tables.is_filed_as_now(
            table, excerpt.years if excerpt else None
        ):
            write_partitions(get_changed_years())
        elif excerpt:
            write_partitions(excerpt.years_touched(table))
        else:
            target.create(
                _assign_year_partitions(output, table, df), **tables.filing(table)
            )
    if table == "expansion":
        build_pool_index(target, tables.pool_index)


def _assign_year_partitions(
    output: JobOutput, table: str, df: DataFrame, excerpt: TableSubset | None = None
) -> DataFrame:
    strata = excerpt.strata_filing(table) if excerpt else output.tables["expansion"]
    return with_partition_year(table, df, strata)
