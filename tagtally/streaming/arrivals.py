"""Read fish recovery records as a stream and upsert derived results into a table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tagtally.sources.files import Location
from tagtally.sources.schemas import SCHEMAS, validate_schema
from tagtally.sources.tables import Tables
from tagtally.sources.year_tables import YearPartitionedTable
from tagtally.streaming.targets import UpsertTable


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and snapshot settings for a streaming query.

    With an ``interval`` such as "1 minute", the query runs indefinitely. Without one, it processes
    the available files and stops; the next run resumes from the checkpoint.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    snapshot_every: int = 20


def read_recovery_fish_stream(tables: Tables, config: StreamConfig) -> DataFrame:
    """Stream ``recovery_fish`` from a single Parquet file or an append-only directory tree."""
    spark = tables.spark
    schema = SCHEMAS["recovery_fish"]
    path = tables.paths["recovery_fish"]
    if YearPartitionedTable(Location(spark, path), schema).is_managed():
        raise ValueError(
            f"{path} is replaced by loads; stream from the folder that fish arrive in"
        )
    if not spark.read.schema(schema).parquet(path, recursiveFileLookup=True).isEmpty():
        validate_schema(
            "recovery_fish", spark.read.parquet(path, recursiveFileLookup=True).schema
        )
    # By default, Spark ignores files over a week older than the newest, even if they just arrived.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d",
        maxFilesPerTrigger=config.files_per_batch,
        recursiveFileLookup=True,
    )
    # The file source rejects a single file unless its path is a glob pattern.
    parent_dir, name = path.rsplit("/", 1)
    return reader.parquet(f"{parent_dir}/{{{name}}}")


def upsert_stream(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: UpsertTable,
    config: StreamConfig,
) -> DataFrame:
    """Transform and upsert each micro-batch of a stateless stream, then return the final table.

    The optimizer can't prune columns across ``foreachBatch``, so select them on ``stream_df``.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform(batch_df), batch_id, config.snapshot_every)

    return _run_stream(stream_df, upsert_batch, table, config)


def upsert_aggregated_stream(
    aggregated_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: UpsertTable,
    config: StreamConfig,
) -> DataFrame:
    """Like ``upsert_stream``, for an aggregation whose micro-batches contain the updated groups."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only when a batch is fully consumed, so materialize even a
        # replayed batch, which the table would skip.
        batch_df.persist().count()
        try:
            table.upsert(transform(batch_df), batch_id, config.snapshot_every)
        finally:
            batch_df.unpersist()

    return _run_stream(aggregated_df, upsert_batch, table, config)


def _run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: UpsertTable,
    config: StreamConfig,
) -> DataFrame:
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", (table.root / "_checkpoint").path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
