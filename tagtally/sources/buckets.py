"""Tables bucketed by stratum, so that a full run can merge them without a shuffle.

This uses Spark's native bucketing. The strata, their child tables and a job's intermediate results
are hashed by stratum into the same number of buckets, which co-locates a merge's inputs in one
task. To support this, marks are stored with the stratum ID of their tag.

Each bucket is read by a single task, so hot strata that would skew a bucket are stored in a
separate, unbucketed partition and merged like flat tables::

    expansion_result.parquet/_buckets.json
    expansion_result.parquet/hot=false/     expansion_result.parquet/hot=true/

The directory remains readable as plain Parquet.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tagtally.sources.files import Location, write_parquet

BUCKETED_TABLES = (
    "expansion",
    "expansion_result",
    "checked_tag",
    "checked_mark",
    "expansion_adjustment",
)

_BUCKETS_FILE = "_buckets.json"

TransformFn = Callable[..., DataFrame]


class Layout:
    """Storage and processing layout for rows keyed by stratum. The base layout is unbucketed."""

    def each_part(self, transform: TransformFn, *inputs: DataFrame) -> DataFrame:
        """Apply ``transform`` to the inputs. It must process each stratum independently."""
        return transform(*inputs)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Return ``df`` co-partitioned by stratum with the stored tables, if they are bucketed."""
        return df

    def reduced(self, aggregate: TransformFn, stored_df: DataFrame) -> DataFrame:
        """Aggregate stored rows to one row per stratum, partitioned as in ``aligned``."""
        return self.each_part(
            lambda part_df: self.aligned(aggregate(part_df)), stored_df
        )

    def write(self, df: DataFrame, target: Location) -> DataFrame:
        """Write a new table atomically and return a DataFrame that reads from it."""
        return write_parquet(df, target)

    def read(self, source: Location) -> DataFrame:
        return source.spark.read.parquet(source.path)


FLAT = Layout()


@dataclass(frozen=True)
class Bucketing(Layout):
    """Layout defined by a bucket count and the hot strata left unbucketed (None for a null key).

    If there are hot strata, DataFrames that can have many rows per stratum include a ``hot``
    column. It is a literal in each branch of the union, so filtering on it prunes the other branch.
    """

    buckets: int
    hot_strata: tuple[str | None, ...] = ()

    @classmethod
    def of(cls, table_dir: Location) -> "Bucketing | None":
        """Load a table's bucketing metadata, or return None if it is not bucketed."""
        if not (metadata_file := table_dir / _BUCKETS_FILE).exists():
            return None
        metadata = metadata_file.read_json()
        return cls(metadata["buckets"], tuple(metadata["hot_strata"]))

    def each_part(self, transform: TransformFn, *inputs: DataFrame) -> DataFrame:
        if not self.hot_strata:
            return transform(*inputs)
        return _union_with_hot_rows(
            *(
                transform(*(self._part(df, is_hot) for df in inputs))
                for is_hot in (False, True)
            )
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        # Spark skips this shuffle if the data is already partitioned this way.
        return df.repartition(self.buckets, _bucket_key(df.columns))

    def flagged(self, df: DataFrame) -> DataFrame:
        """Add the ``hot`` column if it is missing and the layout has hot strata."""
        if "hot" in df.columns or not self.hot_strata:
            return df
        key = col(_bucket_key(df.columns))
        in_hot_strata = key.isin(
            [stratum for stratum in self.hot_strata if stratum is not None]
        )
        is_hot = when(key.isNull(), None in self.hot_strata).otherwise(in_hot_strata)
        return df.withColumn("hot", is_hot)

    def write(self, df: DataFrame, target: Location) -> DataFrame:
        with target.staged() as staging_dir:
            if "hot" in df.columns:
                self._write_buckets(self._part(df, False), staging_dir / "hot=false")
                write_parquet(self._part(df, True), staging_dir / "hot=true")
            else:
                self._write_buckets(df, staging_dir)
            (staging_dir / _BUCKETS_FILE).write_json(asdict(self))
        return self.read(target, df.drop("hot").schema)

    def read(self, source: Location, schema: StructType | None = None) -> DataFrame:
        schema = schema or super().read(source).drop("hot").schema
        if not (source / "hot=true").exists():
            return self._read_buckets(source, schema)
        hot_df = source.spark.read.schema(schema).parquet((source / "hot=true").path)
        return _union_with_hot_rows(
            self._read_buckets(source / "hot=false", schema), hot_df
        )

    def _part(self, df: DataFrame, is_hot: bool) -> DataFrame:
        return self.flagged(df).filter(col("hot") == is_hot).drop("hot")

    def _write_buckets(self, df: DataFrame, target: Location) -> None:
        key = _bucket_key(df.columns)
        writer = self.aligned(df).write.bucketBy(self.buckets, key).sortBy(key)
        with _temp_catalog_table(target.spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=target.path)

    def _read_buckets(self, source: Location, schema: StructType) -> DataFrame:
        key = _bucket_key(schema.names)
        path = source.path.replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        with _temp_catalog_table(source.spark) as table_name:
            source.spark.sql(
                f"CREATE TABLE {table_name} ({columns}) USING parquet"
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
                f" LOCATION '{path}'"
            )
            # A union preserves bucketing only if the key has no table qualifier; this strips it.
            return source.spark.table(table_name).withMetadata(
                key, {"comment": "id of the stratum"}
            )


def bucketed_columns(table_name: str, schema_columns: list[str]) -> list[str]:
    """Return the columns stored for a bucketed table."""
    return (
        [*schema_columns, "expansion_id"]
        if table_name == "checked_mark"
        else schema_columns
    )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark supports bucketing only through its catalog.

    The table is dropped on exit. DataFrames keep its metadata, and as it is external, files remain.
    """
    table_name = f"tagtally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _bucket_key(columns: list[str]) -> str:
    return "expansion_id" if "expansion_id" in columns else "id"


def _union_with_hot_rows(bucketed_df: DataFrame, hot_df: DataFrame) -> DataFrame:
    return bucketed_df.withColumn("hot", lit(False)).unionByName(
        hot_df.withColumn("hot", lit(True))
    )
