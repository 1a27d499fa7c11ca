"""Point-in-time queries over the stored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagtally.functions.stamps import as_utc
from tagtally.operators.marks import marks_as_of
from tagtally.sources.outputs import read_mark_history
from tagtally.sources.tables import Tables

DEFAULT_INSTANTS = (datetime(2015, 1, 1), datetime(2019, 1, 1), datetime(2022, 1, 1))


def checked_mark_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: Sequence[datetime] = DEFAULT_INSTANTS,
    history_dir: str | None = None,
) -> DataFrame:
    """Return the stored mark counts as of each timestamp, including marks deleted since then.

    Before-images are read from the ``history_dir`` that runs append to or, if none is given, from
    ``checked_mark_history``. Runs up to the earliest timestamp are skipped. Naive timestamps are
    interpreted as UTC.
    """
    tables = Tables(spark, data_dir)
    if history_dir:
        history = read_mark_history(
            spark, history_dir, after=min(as_of, key=as_utc, default=None)
        )
    else:
        history = tables["checked_mark_history"]
    return marks_as_of(tables["checked_mark"], history, tables["checked_tag"], as_of)
