"""Merge-on-read Parquet tables for exactly-once streaming upserts.

Rewriting a large table for every micro-batch would be too slow. Instead, each batch is written to
its own directory, and readers merge the batches into the latest snapshot. The table is periodically
compacted into a new snapshot, if enough data has arrived to justify the rewrite::

    000/000/snapshot-0000000000/   000/000/batch-0000000000/ ... 000/000/batch-0000000019/
    000/001/snapshot-0000000020/   000/001/batch-0000000020/ ...

A snapshot is named after the first batch that it does not contain, and starts a new generation.
Regardless of the stream's age, a read lists only the latest generation and the two small
directories above it, so earlier generations can be deleted. Replaying a batch after a failure is
idempotent.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructField, StructType

from tagtally.operators.joins import join_parent
from tagtally.sources.files import Location, write_parquet
from tagtally.sources.schemas import create_empty_df

# Compact only once batches reach this fraction of the snapshot size, to bound write amplification.
_MIN_GROWTH_RATIO = 0.25


class MergeStrategy(NamedTuple):
    """Functions that reduce several batches to one update and apply it to a snapshot."""

    reduce: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]


class TableSpec(NamedTuple):
    """A table's DDL schema and merge strategy."""

    columns: str
    merge: MergeStrategy


def merge_by_replacement(*keys: str) -> MergeStrategy:
    """Build a last-write-wins strategy that keeps the latest row for each key."""

    def get_latest_records(batches_df: DataFrame) -> DataFrame:
        value_columns = batches_df.drop(*keys, "batch_id").columns
        return batches_df.groupBy(*keys).agg(
            *(expr(f"max_by({name}, batch_id) AS {name}") for name in value_columns)
        )

    def apply_updates(snapshot_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return join_parent(
            snapshot_df, updates_df.select(*keys), keys, "left_anti"
        ).unionByName(updates_df)

    return MergeStrategy(get_latest_records, apply_updates)


def merge_by_aggregation(
    aggregate: Callable[[DataFrame], DataFrame], *keys: str
) -> MergeStrategy:
    """Build a strategy for partial aggregates that can be re-aggregated in any order.

    Only keys present in the batches are re-aggregated. Other snapshot rows pass through unchanged.
    """

    def apply_updates(snapshot_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        matched_df = join_parent(
            snapshot_df, updates_df.select(*keys), keys, "left_semi"
        )
        unmatched_df = join_parent(
            snapshot_df, updates_df.select(*keys), keys, "left_anti"
        )
        return unmatched_df.unionByName(aggregate(matched_df.unionByName(updates_df)))

    return MergeStrategy(
        lambda batches_df: aggregate(batches_df.drop("batch_id")), apply_updates
    )


class UpsertTable:
    """A merge-on-read table written by a single stream, whose checkpoint assigns the batch IDs."""

    def __init__(self, root: Location, layout: TableSpec):
        self.root = root
        self.schema = StructType.fromDDL(layout.columns)
        self.merge = layout.merge

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless a snapshot already exists."""
        generation = self._last_generation()
        if not generation.numbers("snapshot"):
            write_parquet(
                df.select(*self.schema.names), generation.folder("snapshot", 0)
            )

    def upsert(self, df: DataFrame, batch_id: int, snapshot_every: int) -> None:
        """Upsert one batch and compact the table if due. Keys must be unique within the batch."""
        generation = self._last_generation()
        snapshot_id = max(generation.numbers("snapshot"), default=0)
        batch_dir = generation.folder("batch", batch_id)
        if batch_id >= snapshot_id and not batch_dir.exists():
            write_parquet(
                df.selectExpr(*self.schema.names, f"{batch_id}L AS batch_id"), batch_dir
            )
        pending_ids = range(snapshot_id, batch_id + 1)
        if (
            pending_ids
            and len(pending_ids) % snapshot_every == 0
            and generation.has_outgrown(snapshot_id)
        ):
            next_generation = _Generation(self.root, generation.number + 1)
            write_parquet(self.read(), next_generation.folder("snapshot", batch_id + 1))

    def read(self) -> DataFrame:
        """Read the table as of the latest written batch."""
        generation = self._last_generation()
        snapshot_ids = generation.numbers("snapshot")
        batch_ids = generation.numbers("batch")
        snapshot_df = generation.load("snapshot", snapshot_ids, self.schema)
        if not batch_ids:
            return snapshot_df
        if len(batch_ids) == 1:
            updates_df = generation.load("batch", batch_ids, self.schema)
        else:
            batch_schema = StructType(
                [*self.schema, StructField("batch_id", LongType())]
            )
            updates_df = self.merge.reduce(
                generation.load("batch", batch_ids, batch_schema)
            )
        merged_df = (
            self.merge.apply(snapshot_df, updates_df) if snapshot_ids else updates_df
        )
        return merged_df.select(*self.schema.names)

    def _last_generation(self) -> "_Generation":
        """Return the latest generation with a complete snapshot, falling back to generation 0."""
        for prefix in reversed(self.root.names("[0-9]*")):
            for suffix in reversed((self.root / prefix).names("[0-9]*")):
                generation = _Generation(self.root, int(prefix + suffix))
                if generation.numbers("snapshot"):
                    return generation
        return _Generation(self.root, 0)


class _Generation:
    """A directory containing one snapshot and the batches written after it."""

    def __init__(self, table: Location, number: int):
        self.number = number
        self.root = table / f"{number // 1000:03d}/{number % 1000:03d}"

    def folder(self, kind: str, number: int) -> Location:
        return self.root / f"{kind}-{number:010d}"

    def numbers(self, kind: str) -> list[int]:
        return [int(name.rsplit("-", 1)[1]) for name in self.root.names(f"{kind}-*")]

    def has_outgrown(self, snapshot_id: int) -> bool:
        snapshot_dir = self.folder("snapshot", snapshot_id)
        return (
            not snapshot_dir.exists()
            or self.root.size() >= (1 + _MIN_GROWTH_RATIO) * snapshot_dir.size()
        )

    def load(self, kind: str, numbers: list[int], schema: StructType) -> DataFrame:
        if not numbers:
            return create_empty_df(self.root.spark, schema)
        paths = [self.folder(kind, number).path for number in numbers]
        return self.root.spark.read.schema(schema).parquet(*paths)
