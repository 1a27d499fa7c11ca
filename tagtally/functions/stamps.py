"""Run metadata (timestamp and user) and the deterministic row ids derived from it.

This module uses neither the system clock nor random numbers, so task retries and reruns write
exactly the same output as the first attempt.
"""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, regexp_replace, sha2, when


def as_utc(time: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if time.tzinfo is None:
        return time.replace(tzinfo=timezone.utc)
    return time.astimezone(timezone.utc)


def time_key(time: datetime) -> str:
    """Format a datetime as a path-safe UTC string that sorts chronologically."""
    time = as_utc(time)
    return f"{time.year:04d}{time:%m%dT%H%M%S.%fZ}"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


class StampReusedError(RuntimeError):
    """Raised when a run reuses an earlier run's timestamp but makes different changes."""


@dataclass(frozen=True)
class RunStamp:
    """A run's timestamp and user. The timestamp identifies the run, so reuse it only for reruns."""

    time: datetime
    user: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "time", as_utc(self.time))

    def __str__(self) -> str:
        return f"{self.time.isoformat()} by {self.user}"

    @property
    def key(self) -> str:
        return time_key(self.time)

    def id_unless_stored(self, *natural_key: str) -> Column:
        """Return the existing ``id`` if ``is_stored`` is true, otherwise generate a new one."""
        return when(col("is_stored"), col("id")).otherwise(self.new_id(*natural_key))

    def new_id(self, *natural_key: str) -> Column:
        """Generate a name-based UUID (version 8) from the run timestamp and the natural key."""
        namespace = "|".join((self.time.isoformat(), *natural_key))
        name = concat_ws("|", lit(namespace), *natural_key)
        return regexp_replace(
            sha2(name, 256), "^(.{8})(.{4})(.{3})(.{3})(.{12}).*$", "$1-$2-8$3-8$4-$5"
        )


# Fixed stamp that makes preview output independent of when the preview runs.
PREVIEW_STAMP = RunStamp(datetime(2024, 1, 1), "tagtally")


def resolve_stamp(stamp: RunStamp | None, *output_dirs: str | None) -> RunStamp:
    """Return the job's stamp, defaulting to ``PREVIEW_STAMP`` only if no output directory is set.

    New ids and history rows derive from the stamp, so two real runs must never share it.
    """
    if stamp is None and any(output_dirs):
        raise ValueError(
            "a job that is given an output or history folder needs its own stamp"
        )
    return stamp or PREVIEW_STAMP
