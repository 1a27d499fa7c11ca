"""Index of the run years each pool spans, so that scoped runs can prune year partitions.

Nearly all pools fall within one run year, so only multi-year pools are indexed. The index is stored
in the strata directory with a fingerprint of the data files. If a writer that doesn't maintain it
(such as a load) changes those files, it is ignored until the next job to write strata rebuilds it.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from tagtally.sources.files import checksum_agg, fingerprint, write_parquet
from tagtally.sources.year_tables import YearPartitionedTable, collect_run_years

_ROWS, _NOTE = "_pool_years", "_pool_years.json"


@dataclass(frozen=True)
class PoolIndex:
    """Index metadata: its path, and the strata's ``compute_link_digest`` and file fingerprint."""

    path: str
    links: str
    files: str

    @classmethod
    def of(cls, strata_table: YearPartitionedTable) -> "PoolIndex | None":
        """Load the table's index, or return None if it is missing or stale."""
        if not (strata_table.root / _NOTE).exists():
            return None
        index = cls(**(strata_table.root / _NOTE).read_json())
        return index if index.files == _compute_fingerprint(strata_table) else None

    def years_of(self, strata_df: DataFrame) -> list[int | None]:
        """Return the run years of these strata and of any strata that share a pool with them."""
        reader = strata_df.sparkSession.read.schema(
            "pooled_expansion_id string, years array<int>"
        )
        multi_year_pools_df = reader.parquet(self.path).join(
            strata_df.select("pooled_expansion_id").distinct(),
            "pooled_expansion_id",
            "left_semi",
        )
        return collect_run_years(
            strata_df.select("run_year").union(
                multi_year_pools_df.select(explode("years"))
            )
        )


def build_pool_index(
    strata_table: YearPartitionedTable, reusable_index: PoolIndex | None = None
) -> None:
    """Index newly written strata. If given, ``reusable_index`` must have the same pool links."""
    if (strata_table.root / _NOTE).exists():
        return
    if reusable_index:
        index = replace(reusable_index, files=_compute_fingerprint(strata_table))
    else:
        index_dir = strata_table.root / _ROWS
        links_df = _links(strata_table.read())
        if not index_dir.exists():
            years_agg = collect_set("run_year").alias("years")
            pool_years_df = links_df.groupBy("pooled_expansion_id").agg(years_agg)
            write_parquet(pool_years_df.filter("size(years) > 1"), index_dir)
        index = PoolIndex(
            index_dir.path,
            compute_link_digest(links_df),
            _compute_fingerprint(strata_table),
        )
    (strata_table.root / _NOTE).write_json(asdict(index))


def compute_link_digest(strata_df: DataFrame) -> str:
    """Return a digest of the (pool ID, run year) pairs, which determine each pool's partition."""
    return (
        _links(strata_df)
        .select(checksum_agg("pooled_expansion_id", "run_year"))
        .first()
        .digest
    )


def _links(strata_df: DataFrame) -> DataFrame:
    return strata_df.filter("pooled_expansion_id IS NOT NULL").select(
        "pooled_expansion_id", "run_year"
    )


def _compute_fingerprint(strata_table: YearPartitionedTable) -> str:
    partition_dirs = strata_table.folders()
    return (
        fingerprint(strata_table.root.spark, partition_dirs) if partition_dirs else ""
    )
