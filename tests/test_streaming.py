"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagtally.sources.files import Location
from tagtally.sources.outputs import OutputInUseError
from tagtally.streaming import jobs, jobs_sql
from tagtally.streaming.arrivals import StreamConfig
from tagtally.streaming.tables import TABLE_SPECS
from tagtally.streaming.targets import TableSpec, UpsertTable, merge_by_replacement
from tests.support import (
    build_arrow_table,
    assert_same_table,
    collect_multiset,
    fish,
    get_executed_plan,
    rows,
    run_sql,
    utc,
    write_tables,
)
from tests.unruly import generate_edge_case_tables

STREAMS = [name for name in vars(jobs) if name.startswith("stream_")]
STREAM_CONFIG = StreamConfig(files_per_batch=1, snapshot_every=2)
NUM_FILES = 5

# A file moved into the source directory keeps its original modification time.
OLD_TIMESTAMP = utc(2001, 1, 1).timestamp()


@pytest.fixture
def arrivals(tmp_path) -> Path:
    """An empty ``recovery_fish`` source directory alongside the other edge-case tables."""
    write_tables(
        tmp_path / "in", **generate_edge_case_tables(seed=1) | {"recovery_fish": None}
    )
    (tmp_path / "in/recovery_fish.parquet").mkdir()
    return tmp_path / "in/recovery_fish.parquet"


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, unruly_dir, arrivals, tmp_path, monkeypatch, name
):
    all_fish = pq.read_table(f"{unruly_dir}/recovery_fish.parquet")

    def write_input_files(*parts: int) -> None:
        for part in parts:
            records = all_fish.take(list(range(part, len(all_fish), NUM_FILES)))
            pq.write_table(records, arrivals / f"{part}.parquet")

    def run_stream():
        return getattr(jobs, name)(
            spark, str(arrivals.parent), f"{tmp_path}/out", STREAM_CONFIG
        )

    original_upsert = UpsertTable.upsert

    def upsert_then_fail_on_second_batch(table, batch_df, batch_id, snapshot_every):
        original_upsert(table, batch_df, batch_id, snapshot_every)
        if batch_id == 1:
            raise OSError("power cut")

    write_input_files(0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail_on_second_batch)
        run_stream()
    write_input_files(3, 4)
    os.utime(arrivals / "4.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    expected = run_sql(unruly_dir, getattr(jobs_sql, name.upper()))
    assert_same_table(run_stream().toArrow(), expected)
    assert_same_table(
        jobs.read_stream_table(spark, f"{tmp_path}/out").toArrow(), expected
    )
    assert (tmp_path / "out/000/002/snapshot-0000000004").exists()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_source(spark, arrivals, name):
    result_df = getattr(jobs, name)(spark, str(arrivals.parent))
    assert result_df.filter(
        "refreshed" if "refreshed" in result_df.columns else "true"
    ).isEmpty()


def test_stream_rejects_checkpoint_from_another_stream(spark, arrivals, tmp_path):
    jobs.stream_weekly_recoveries(spark, str(arrivals.parent), f"{tmp_path}/out")
    with pytest.raises(OutputInUseError):
        jobs.stream_mark_class_counts(spark, str(arrivals.parent), f"{tmp_path}/out")


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    spec = TableSpec("id bigint, value string", merge_by_replacement("id"))
    table = UpsertTable(Location(spark, str(tmp_path)), spec)
    table.start_from(spark.range(20_000).selectExpr("id", "sha(string(id)) AS value"))
    for batch_id in range(2):
        table.upsert(spark.sql(f"SELECT 7L AS id, '{batch_id}' AS value"), batch_id, 1)
    assert [path.name for path in tmp_path.rglob("snapshot-*")] == [
        "snapshot-0000000000"
    ]
    assert (
        table.read().count() == 20_000
        and table.read().filter("id = 7").first().value == "1"
    )


def test_read_aggregates_only_updated_keys_and_lists_only_recent_batches(
    spark, tmp_path, monkeypatch
):
    def make_batch(num_rows: int):
        return (
            spark.range(num_rows)
            .selectExpr("id AS recovery_id", "1L AS entries")
            .to(table.schema)
        )

    table = UpsertTable(Location(spark, str(tmp_path)), TABLE_SPECS["recoveries"])
    for batch_id, num_rows in enumerate([10, 10, 1000, 1000, 1]):
        table.upsert(make_batch(num_rows), batch_id, snapshot_every=2)
    listed_names, original_names = [], Location.names

    def record_listing(location: Location, pattern: str) -> list[str]:
        listed_names.extend(matches := original_names(location, pattern))
        return matches

    monkeypatch.setattr(Location, "names", record_listing)
    current_df = table.read()
    assert {name for name in listed_names if "-" in name} == {
        "snapshot-0000000004",
        "batch-0000000004",
    }
    assert collect_multiset(current_df, "entries") == rows(
        (5,), *[(4,)] * 9, *[(2,)] * 990
    )

    unchanged_keys_plan = re.search(
        r"Union\n((?: +:.*\n)+)", get_executed_plan(current_df)
    )[1]
    assert "LeftAnti" in unchanged_keys_plan and not re.search(
        "Aggregate|hashpartitioning", unchanged_keys_plan
    )


def test_running_stream_discovers_new_partitions_and_output_is_readable(
    spark, arrivals, tmp_path
):
    output_dir = f"{tmp_path}/out"

    def add_partition(day: int) -> None:
        (tmp_path / "upload").mkdir()
        records = build_arrow_table("recovery_fish", fish("s0", recovery_id=day))
        pq.write_table(records, tmp_path / "upload/fish.parquet")
        (tmp_path / "upload").rename(arrivals / f"day={day}")

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(output_dir, f"000/000/batch-{batch_id:010d}").exists():
            assert time.monotonic() < deadline and not future.done(), future.exception(
                0
            )
            time.sleep(0.1)

    add_partition(day=1)
    with ThreadPoolExecutor() as executor:
        config = StreamConfig(interval="200 milliseconds")
        future = executor.submit(
            jobs.stream_latest_recovery, spark, str(arrivals.parent), output_dir, config
        )
        try:
            wait_for_batch(0)
            add_partition(day=2)
            wait_for_batch(1)
            assert collect_multiset(
                jobs.read_stream_table(spark, output_dir), "recovery_id"
            ) == rows((1,), (2,))
        finally:
            for query in spark.streams.active:
                query.stop()
