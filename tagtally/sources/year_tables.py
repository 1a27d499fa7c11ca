"""Tables partitioned by run year, with support for overwriting individual partitions.

The table directory contains only current data, so any reader can use it::

    recoveries/run_year=2017/   recoveries/run_year=2018/   recoveries/_layout.json
    _replaced/recoveries/000002/run_year=2018/

Spark's built-in partition overwrite deletes before it renames, so a failure can lose a partition.
It also leaves stale rows in a partition that has become empty. Here, replaced partitions are
archived instead, as a record of what was published. The next write completes an interrupted one.
"""

from collections.abc import Collection, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagtally.sources.files import Location, UnfinishedOutputError
from tagtally.sources.formats import PARQUET, FileFormat
from tagtally.sources.schemas import create_empty_df

_LAYOUT_FILE = "_layout.json"
_YEAR_PARTITION_GLOB = "run_year=*"


class YearPartitionedTable:
    """A single-writer table partitioned by run year. Do not read it during a partition swap."""

    def __init__(
        self, root: Location, schema: StructType, file_format: FileFormat = PARQUET
    ):
        self.root = root
        self.schema = schema.toNullable()
        self.file_format = file_format

    def exists(self) -> bool:
        return bool(self.root.names(_YEAR_PARTITION_GLOB)) or self.is_managed()

    def is_managed(self) -> bool:
        """Return whether the table was written by this class."""
        return (
            self.root / _LAYOUT_FILE
        ).exists() or self._interrupted_swap() is not None

    def layout(self) -> dict[str, Any]:
        """Return the table metadata. ``elsewhere`` lists partitions stored in other tables."""
        if self._interrupted_swap():
            raise UnfinishedOutputError(
                f"start the job that writes {self.root.path} again"
            )
        layout_file = self.root / _LAYOUT_FILE
        return layout_file.read_json() if layout_file.exists() else {}

    def folders(self) -> list[str]:
        """Return the path of every partition."""
        own_paths = [
            f"{self.root.path}/{name}" for name in self.root.names(_YEAR_PARTITION_GLOB)
        ]
        return own_paths + self.layout().get("elsewhere", [])

    def read(self) -> DataFrame:
        """Read the current rows. Filtering on ``run_year`` prunes the other partitions."""
        paths_by_base: dict[str, list[str]] = {}
        for partition_path in self.folders():
            paths_by_base.setdefault(partition_path.rsplit("/", 1)[0], []).append(
                partition_path
            )
        if not paths_by_base:
            return create_empty_df(self.root.spark, self.schema)
        reader = self.file_format.reader(self.root.spark, self.schema)
        dfs = [
            reader.load(paths, basePath=base) for base, paths in paths_by_base.items()
        ]
        return reduce(DataFrame.unionByName, dfs).select(*self.schema.names)

    def create(self, df: DataFrame, **layout: Any) -> None:
        """Create the table atomically. It must not already exist."""
        staging_dir = self._write(df)
        (staging_dir / _LAYOUT_FILE).write_json(layout)
        staging_dir.move_to(self.root)

    def replace_years(
        self, df: DataFrame, years: Iterable[int | None] = (), **layout
    ) -> None:
        """Overwrite the partitions in ``df``, and clear any of ``years`` it has no rows for."""
        self.adopt(self._write(df), years, **layout)

    def replace_all(self, df: DataFrame, **layout: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self.adopt(self._write(df), None, **layout)

    def adopt(
        self, staging_dir: Location, years: Iterable[int | None] | None, **layout: Any
    ) -> None:
        """Swap in staged partitions, and clear any of ``years`` (all if None) that aren't staged."""
        self.recover()
        if self.root.names("[^_.]*") and not self.is_managed():
            raise FileExistsError(
                f"{self.root.path} holds files that no job here has published"
            )
        replaced_partitions = set(self.root.names(_YEAR_PARTITION_GLOB))
        if years is not None:
            target_partitions = {
                *staging_dir.names(_YEAR_PARTITION_GLOB),
                *map(year_folder, years),
            }
            replaced_partitions &= target_partitions
            layout["elsewhere"] = exclude_dirs(
                self.layout().get("elsewhere", []), target_partitions
            )
        (staging_dir / _LAYOUT_FILE).write_json(layout)
        swap_id = 1 + max(map(int, self._swaps.names("[0-9]*")), default=0)
        to_archive = [*sorted(replaced_partitions), *self.root.names(_LAYOUT_FILE)]
        with (self._swaps / f"{swap_id:06d}").staged() as swap_dir:
            (swap_dir / "_replaces.json").write_json(to_archive)
            staging_dir.move_to(swap_dir / "_incoming")
        self.recover()

    def recover(self) -> None:
        """Complete any pending swap. Each step is idempotent, and the layout file is moved last."""
        if swap_dir := self._interrupted_swap():
            for name in (swap_dir / "_replaces.json").read_json():
                if not (swap_dir / name).exists():
                    (self.root / name).move_to(swap_dir / name)
            for name in [
                *(swap_dir / "_incoming").names(_YEAR_PARTITION_GLOB),
                _LAYOUT_FILE,
            ]:
                (swap_dir / f"_incoming/{name}").move_to(self.root / name)

    @property
    def _swaps(self) -> Location:
        parent, name = self.root.path.rsplit("/", 1)
        return Location(self.root.spark, f"{parent}/_replaced/{name}")

    def _interrupted_swap(self) -> Location | None:
        for swap_id in self._swaps.names("[0-9]*")[-1:]:
            if (self._swaps / f"{swap_id}/_incoming/{_LAYOUT_FILE}").exists():
                return self._swaps / swap_id
        return None

    def _write(self, df: DataFrame) -> Location:
        staging_dir = self.root.parent.new_draft()
        rebalanced_df = df.to(self.schema).hint("rebalance", "run_year")
        self.file_format.writer(rebalanced_df).partitionBy("run_year").save(
            staging_dir.path
        )
        return staging_dir


def year_folder(year: int | None) -> str:
    return f"run_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def exclude_dirs(paths: Iterable[str], dir_names: Collection[str]) -> list[str]:
    """Return the paths whose last component is not in ``dir_names``."""
    return [path for path in paths if path.rsplit("/", 1)[1] not in dir_names]


def collect_run_years(df: DataFrame) -> list[int | None]:
    """Collect the few distinct run years to the driver, for selecting partitions."""
    return [row.run_year for row in df.select("run_year").distinct().collect()]


def build_year_filter(years: Collection[int | None]) -> Column:
    """Build a predicate that matches ``years``. A None entry matches a null ``run_year``."""
    in_years = col("run_year").isin(sorted(year for year in years if year is not None))
    return in_years | col("run_year").isNull() if None in years else in_years


def publish_by_year(df: DataFrame, root: Location) -> DataFrame:
    """Overwrite a year-partitioned Parquet table with ``df`` and read it back."""
    table = YearPartitionedTable(root, df.schema)
    table.replace_all(df)
    return table.read()
