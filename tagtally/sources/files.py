"""Path utilities and atomic writes for the cluster's file system.

Output is committed with a single rename, so the file system must support atomic directory
renames, as Structured Streaming's checkpoints also require. Existing output is never
overwritten or removed.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, xxhash64


class UnfinishedOutputError(RuntimeError):
    """The directory belongs to an unfinished job, so its contents are inconsistent."""


class Location:
    """A file or directory on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(self._hadoop_path).toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rsplit("/", 1)[0] + "/")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return sorted entry names matching a glob, or an empty list for a missing directory."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path) or []
        return sorted(status.getPath().getName() for status in matches)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, indent=1, sort_keys=True).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file, which must not exist yet."""
        with self.staged() as staging_file:
            stream = self._fs.create(staging_file._hadoop_path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target.parent._hadoop_path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def new_draft(self) -> Location:
        """Return a unique staging path in this directory, named so Spark's readers ignore it."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def new_temporary_folder(self) -> Location:
        """Create a temporary subdirectory. Only the subdirectory is deleted on application exit."""
        temp_dir = self / f"tagtally-{uuid.uuid4().hex}"
        self._fs.mkdirs(temp_dir._hadoop_path)
        self._fs.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging path and rename it to this location if the block succeeds."""
        staging_path = self.parent.new_draft()
        yield staging_path
        staging_path.move_to(self)


def checksum_agg(*columns: str) -> Column:
    """Return an order-independent checksum aggregate that is sensitive to duplicate rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns))
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(19, 0)"))).alias(
        "digest"
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of the path, size and modification time of all data files under ``paths``."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return (
        files_df.select(checksum_agg("path", "length", "modificationTime"))
        .first()
        .digest
    )


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create a scratch directory that is shared by all executors and deleted on application exit.

    It is created under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return Location(spark, root).new_temporary_folder()


def resolve_output_dir(spark: SparkSession, path: str | None) -> Location:
    """Return the directory at ``path``, or a new scratch directory if no path is given."""
    return Location(spark, path) if path else create_scratch_dir(spark)


def write_parquet(df: DataFrame, target: Location) -> DataFrame:
    """Write a new Parquet table atomically and return a DataFrame that reads from it."""
    with target.staged() as staging_dir:
        df.write.parquet(staging_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(target.path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return write_parquet(df, create_scratch_dir(df.sparkSession) / "rows")


class IterativeMaterializer:
    """A variant of ``materialize`` for loops where each iteration reads only the previous one."""

    def __init__(self):
        self._last: Location | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize this iteration and delete the previous iteration's scratch directory."""
        scratch_dir = create_scratch_dir(df.sparkSession)
        materialized_df = write_parquet(df, scratch_dir / "rows")
        if self._last:
            self._last._fs.delete(self._last._hadoop_path, True)
        self._last = scratch_dir
        return materialized_df
