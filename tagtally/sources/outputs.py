"""Output directory management for jobs that produce new versions of stored tables.

Layout::

    _started.json      the job's arguments and a fingerprint of its input files
    work/<step>/       intermediate results
    <table>.parquet/   the new version of each table that the job changes
    reports/<name>/    findings and reports
    quarantine/        rows quarantined by the job
    _finished.json     completion marker, written last: paths of the unchanged tables

Each output is written once. A restarted job skips outputs that already exist, which is
sufficient for recovery because the inputs are immutable.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from tagtally.functions.stamps import RunStamp, StampReusedError, time_key
from tagtally.sources.buckets import FLAT, Layout, TransformFn
from tagtally.sources.files import (
    Location,
    checksum_agg,
    fingerprint,
    resolve_output_dir,
    write_parquet,
)
from tagtally.sources.schemas import MARK_HISTORY, extend_schema
from tagtally.sources.tables import FINISHED_FILE, STARTED_FILE, Tables

_log = logging.getLogger(__name__)

Build = Callable[[], DataFrame]


class OutputInUseError(RuntimeError):
    """The directory contains output from another job, or from this job with different inputs."""


def claim_output_dir(root: Location, manifest: dict[str, Any]) -> None:
    """Claim an empty directory by writing ``manifest``, or verify that an existing one matches."""
    started_file = root / STARTED_FILE
    if started_file.exists():
        if started_file.read_json() != manifest:
            raise OutputInUseError(
                f"{started_file.path} names other arguments or inputs"
            )
    elif root.names("[^_.]*"):
        raise OutputInUseError(f"{root.path} is not empty")
    else:
        started_file.write_json(manifest)


def read_mark_history(
    spark: SparkSession, history_dir: str, after: datetime | None = None
) -> DataFrame:
    """Read mark before-images from the history, optionally only for runs later than ``after``.

    Partition pruning skips the files of earlier runs.
    """
    schema = extend_schema("checked_mark_history", run=StringType())
    history_df = spark.read.schema(schema).parquet(history_dir)
    if after:
        history_df = history_df.filter(
            history_df.run.isNull() | (history_df.run > time_key(after))
        )
    return history_df.to(MARK_HISTORY)


class JobOutput:
    """Validates a job's input tables and claims an output directory for it and its arguments."""

    def __init__(
        self,
        tables: Tables,
        path: str | None,
        input_tables: Sequence[str],
        job: str,
        **arguments: Any,
    ):
        self.spark = tables.spark
        self.tables = tables
        tables.several(*input_tables)
        manifest = {
            "job": job,
            "arguments": {name: str(value) for name, value in arguments.items()},
        }
        # Jobs that write to scratch space cannot be resumed, so they need no input fingerprint.
        if path:
            input_dirs = [
                directory for name in input_tables for directory in tables.folders(name)
            ]
            manifest["inputs"] = fingerprint(self.spark, input_dirs)
        self.root = resolve_output_dir(self.spark, path)
        self.own_history_dir = f"{self.root.path}/checked_mark_history"
        self.years_of_changed_strata: list[int] | None = None
        claim_output_dir(self.root, manifest)

    def step(self, name: str, build: Build, layout: Layout = FLAT) -> DataFrame:
        """Materialize an intermediate result."""
        return self._once(self.root / f"work/{name}", build, layout)

    def merge(
        self, name: str, layout: Layout, transform: TransformFn, *inputs: DataFrame
    ) -> DataFrame:
        """Materialize ``transform(*inputs)`` in ``layout``. It must process strata independently."""
        return self.step(name, lambda: layout.each_part(transform, *inputs), layout)

    def stratum_ledger(self, name: str, build: Build, layout: Layout) -> DataFrame:
        """Materialize the change ledger for ``expansion``.

        If the strata are partitioned by year, collect ``years_of_changed_strata`` during the write.
        """
        if (
            not self.tables.by_year("expansion")
            or (self.root / f"work/{name}").exists()
        ):
            return self.step(name, build, layout)
        observation = Observation()
        years_expr = "collect_set(if(action = 'keep', NULL, run_year)) AS years"
        ledger_df = self.step(
            name, lambda: build().observe(observation, expr(years_expr)), layout
        )
        self.years_of_changed_strata = list(observation.get["years"])
        return ledger_df

    def table(self, name: str, build: Build, layout: Layout = FLAT) -> DataFrame:
        """Write the new version of a table."""
        return self._once(self.root / f"{name}.parquet", build, layout)

    def quarantine(self, name: str, build: Build) -> DataFrame:
        """Write rows removed from a table to the quarantine directory."""
        return self._once(self.root / f"quarantine/{name}", build)

    def report(self, name: str, build: Build) -> DataFrame:
        """Write a report for human review."""
        return self._once(self.root / f"reports/{name}", build)

    def findings(self, stage: str, build: Build) -> DataFrame:
        """Write one partition of the ``findings`` report, which is partitioned by stage."""
        return self.report(f"findings/stage={stage}", build)

    def append_history(
        self, history_dir: str | None, stamp: RunStamp, df: DataFrame
    ) -> DataFrame:
        """Append a run's rows to the mark history, in a partition keyed by the run timestamp.

        Repeating a run is idempotent, even from another copy of the tables. Reusing a timestamp
        with different rows raises ``StampReusedError``.
        """
        run_dir = (
            Location(self.spark, history_dir or self.own_history_dir)
            / f"run={stamp.key}"
        )
        if not run_dir.exists():
            return write_parquet(df, run_dir)
        stored_df = read_mark_history(self.spark, run_dir.path)
        digest = checksum_agg(*MARK_HISTORY.names)
        if stored_df.select(digest).first() != df.select(digest).first():
            raise StampReusedError(
                f"{run_dir.path} holds other changes; give this run its own time"
            )
        return stored_df

    def finish(self) -> None:
        """Mark the output as complete, which makes it readable as ``Tables``."""
        if (self.root / FINISHED_FILE).exists():
            return
        written_tables = {
            file.removesuffix(".parquet") for file in self.root.names("*.parquet")
        }
        unchanged_paths = {
            name: path
            for name, path in self.tables.paths.items()
            if name not in written_tables
        }
        (self.root / FINISHED_FILE).write_json(unchanged_paths)

    def _once(self, target: Location, build: Build, layout: Layout = FLAT) -> DataFrame:
        if target.exists():
            _log.info("already written: %s", target.path)
            return layout.read(target)
        _log.info("writing %s", target.path)
        return layout.write(build(), target)
