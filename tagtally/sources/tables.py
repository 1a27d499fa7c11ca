"""Read the tables in a data directory with their declared schemas."""

from collections.abc import Collection, Iterator, Mapping
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagtally.session import run_concurrently
from tagtally.sources.buckets import BUCKETED_TABLES, FLAT, Bucketing, Layout
from tagtally.sources.files import Location, UnfinishedOutputError, checksum_agg
from tagtally.sources.pool_index import PoolIndex, compute_link_digest
from tagtally.sources.schemas import (
    ALL_SCHEMAS,
    POOL_JOIN_KEYS,
    SCHEMAS,
    validate_schema,
    with_run_year,
)
from tagtally.sources.year_tables import YearPartitionedTable, build_year_filter

# Marker files that a job writes to claim its output directory and to mark it complete.
STARTED_FILE = "_started.json"
FINISHED_FILE = "_finished.json"


def as_strata(expansion_df: DataFrame) -> DataFrame:
    """Rename ``id`` to ``expansion_id``, the join key used by the other tables."""
    return expansion_df.withColumnRenamed("id", "expansion_id")


class Tables(Mapping[str, DataFrame]):
    """The tables of one folder: ``tables["expansion"]`` is ``<folder>/expansion.parquet``.

    A table may be a Parquet file, a folder of them, a ``YearTable`` in which each row is filed
    under the run year of its stratum, or bucketed by stratum. The output folder of a finished job
    can be read too: tables that the job left alone are found where it read them. Iterating gives
    the tables of a run.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.root = Location(spark, data_dir)
        self._frames: dict[str, DataFrame] = {}
        self._split: dict[str, YearPartitionedTable | None] = {}
        self._digests: dict[frozenset[int] | None, dict[str, str]] = {}

    @cached_property
    def paths(self) -> dict[str, str]:
        """The storage path of each table."""
        default_paths = {
            name: f"{self.root.path}/{name}.parquet" for name in ALL_SCHEMAS
        }
        if not (self.root / STARTED_FILE).exists():
            return default_paths
        if not (self.root / FINISHED_FILE).exists():
            raise UnfinishedOutputError(
                f"start the job that writes {self.root.path} again"
            )
        return default_paths | (self.root / FINISHED_FILE).read_json()

    @cached_property
    def layout(self) -> Layout:
        """The bucketing shared by the strata and all their child tables, otherwise ``FLAT``."""
        specs = (
            Bucketing.of(Location(self.spark, self.paths[name]))
            for name in BUCKETED_TABLES
        )
        first = next(specs)
        return first if first and all(spec == first for spec in specs) else FLAT

    @cached_property
    def pool_index(self) -> PoolIndex | None:
        """The pool-to-years index, or None if it is stale or the strata aren't year-partitioned."""
        strata = self.by_year("expansion")
        return PoolIndex.of(strata) if strata else None

    @property
    def strata(self) -> DataFrame:
        return as_strata(self["expansion"])

    def several(self, *names: str) -> list[DataFrame]:
        """Read several tables concurrently, since each schema check runs a small Spark job."""
        return run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def as_laid_out(self, name: str) -> DataFrame:
        """Return the table including the extra ``layout`` columns that merges rely on."""
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def by_year(self, name: str) -> YearPartitionedTable | None:
        """Return the table as a ``YearPartitionedTable``, or None if it isn't year-partitioned."""
        if name not in self._split:
            table = YearPartitionedTable(
                Location(self.spark, self.paths[name]), with_run_year(name)
            )
            self._split[name] = table if table.exists() else None
        return self._split[name]

    def folders(self, name: str) -> list[str]:
        """Return all paths that a table is read from."""
        partitioned_table = self.by_year(name)
        return partitioned_table.folders() if partitioned_table else [self.paths[name]]

    def of_years(self, name: str, years: Collection[int]) -> DataFrame:
        """Return a superset of the rows for the strata in ``years``, with ``run_year`` if present.

        Other partitions are pruned, unless the strata in ``years`` have changed since the table was
        partitioned. The null partition is always read, as its rows' strata may have arrived since.
        """
        if not (partitioned_table := self.by_year(name)):
            return self[name]
        stored_digests = partitioned_table.layout().get("strata")
        if (
            stored_digests is not None
            and not self.strata_digests(years).items() <= stored_digests.items()
        ):
            return partitioned_table.read()
        return partitioned_table.read().filter(build_year_filter([*years, None]))

    def strata_digests(self, years: Collection[int] | None = None) -> dict[str, str]:
        """Return a digest of the stratum IDs for each of ``years``, or for every year if None."""
        cache_key = None if years is None else frozenset(years)
        if cache_key not in self._digests:
            strata = (
                self.strata
                if cache_key is None
                else self.strata.filter(build_year_filter(cache_key))
            )
            digests = (
                strata.groupBy("run_year").agg(checksum_agg("expansion_id")).collect()
            )
            self._digests[cache_key] = {str(year): digest for year, digest in digests}
        return self._digests[cache_key]

    def filing(self, name: str) -> dict[str, Any]:
        """Return the metadata to store with a table partitioned by the current strata's years."""
        return (
            {"links": self._links}
            if name in POOL_JOIN_KEYS
            else {"strata": self.strata_digests()}
        )

    def is_filed_as_now(self, name: str, years: Collection[int] | None = None) -> bool:
        """Return whether a table's partitioning is up to date for ``years`` (all years if None)."""
        if name == "expansion":
            return True
        metadata = self.by_year(name).layout()
        if name in POOL_JOIN_KEYS or years is None:
            return self.filing(name).items() <= metadata.items()
        return self.strata_digests(years).items() <= metadata.get("strata", {}).items()

    @cached_property
    def _links(self) -> str:
        return (
            self.pool_index.links
            if self.pool_index
            else compute_link_digest(self.strata)
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.as_laid_out(name)
        return df.to(ALL_SCHEMAS[name]) if self._is_bucketed(name) else df

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def _is_bucketed(self, name: str) -> bool:
        return name in BUCKETED_TABLES and self.layout is not FLAT

    def _read(self, name: str) -> DataFrame:
        # Passing the schema to the reader would silently fill a missing column with nulls.
        if partitioned_table := self.by_year(name):
            for partition_path in partitioned_table.folders()[:1]:
                actual_schema = self.spark.read.parquet(partition_path).schema
                validate_schema(name, actual_schema.add("run_year", "integer"))
            return partitioned_table.read().to(ALL_SCHEMAS[name])
        if self._is_bucketed(name):
            df = self.layout.read(Location(self.spark, self.paths[name]))
            validate_schema(name, df.schema)
            return df
        df = self.spark.read.parquet(self.paths[name])
        validate_schema(name, df.schema)
        return df.to(ALL_SCHEMAS[name])
