"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tagtally.sources.files import materialize

# Broadcast threshold for lookup tables, which normally hold a few dozen rows. Larger ones are
# joined like any other table.
CODE_LIST_BYTES = 1 << 20

# Approximate number of files to read, and bytes to sample from them, for hot key detection.
# The minimum sampling fraction applies when the input size is unknown.
SAMPLE_FILES = 256
_SAMPLE_BYTES = 1 << 20
_LEAST_SAMPLE_SHARE = 1e-4

# Salt buckets are this many times smaller than an average task, so that they distribute evenly.
_SALTS_PER_TASK = 16

# A stratum with fewer stored rows than this can't cause a straggler task, regardless of its share.
LEAST_HOT_ROWS = 10_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which is very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's source tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_limit(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``, in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shuffle_tasks(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Hot join key values in ``scan``, sampled lazily on first use and then cached."""

    def __init__(self, scan: DataFrame, *keys: str):
        self._scan, self._keys = scan, keys

    @cached_property
    def shares(self) -> dict[int, float]:
        """Mapping from each hot key's hash to its fraction of the rows."""
        least_share = 0.5 / shuffle_tasks(self._scan)
        return frequent_values(self._scan, xxhash64(*self._keys), least_share)


def join_code_list(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table, broadcasting it if small enough and using ``join_parent`` otherwise."""
    if input_bytes(lookup) <= CODE_LIST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    return join_parent(rows, lookup, key, how)


def join_parent(
    rows: DataFrame,
    parents: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    scan: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``parents``, which must be unique on the join key.

    Supports inner, left, semi and anti joins. For shuffle joins, hot keys (including null) are
    salted across tasks and the parent row is replicated for each salt. AQE skew handling is not
    enough: it skips joins that read from or feed an aggregate, as most joins here do.

    Hot keys are detected eagerly by sampling ``rows``. If ``rows`` is not a plain table scan, pass
    its source as ``scan``. Joins over similar rows can share one sample through ``hot`` instead.
    Sampling affects only partitioning, never the join result. The salt hashes every column of
    ``rows``, so prune unused columns first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    threshold = broadcast_limit(rows)
    if input_bytes(rows) <= threshold or estimated_bytes(parents) <= threshold:
        return rows.join(parents, keys, how)
    hot = hot or HotKeys(rows if scan is None else scan, *keys)
    return _salted_join(rows, parents, keys, how, hot.shares)


def join_ids(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Join like ``join_parent`` to ids projected from a wider table; see ``shuffle_if_large``."""
    if min(input_bytes(rows), input_bytes(ids)) <= broadcast_limit(rows):
        return join_parent(rows, shuffle_if_large(ids), key, how)
    return _salted_join(
        rows, shuffle_if_large(ids), [key], how, HotKeys(rows, key).shares
    )


def shuffle_if_large(ids: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``ids`` if their source table is too large to broadcast.

    Spark estimates column sizes by apportioning a table's file size by data type. Ids compress
    poorly compared with most columns, so it can estimate millions of ids at a few megabytes and
    then collect hundreds of megabytes on the driver.
    """
    return ids if input_bytes(ids) <= broadcast_limit(ids) else ids.hint("merge")


def _salted_join(
    rows: DataFrame,
    parents: DataFrame,
    keys: list[str],
    how: str,
    shares: dict[int, float],
) -> DataFrame:
    if not shares:
        return rows.join(parents, keys, how)

    key_hash = f"xxhash64({', '.join(keys)})"
    entries = ", ".join(
        f"{hot}L, {get_salt_count(rows, share)}" for hot, share in shares.items()
    )
    hot_hashes = ", ".join(f"{hot}L" for hot in shares)
    num_salts = expr(f"if({key_hash} IN ({hot_hashes}), map({entries})[{key_hash}], 1)")
    salted = rows.withColumn("_salt", salt_column(rows, num_salts))
    replicated = parents.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame derived from large tables to get accurate size statistics.

    Otherwise Spark learns its size only after shuffling the large side of a join with it.
    """
    return df if input_bytes(df) <= broadcast_limit(df) else materialize(df)


def prefilter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``filter_keys`` if the keys are small enough to broadcast.

    Otherwise all rows are returned: this is only an optimization before an aggregation and a join.
    """
    keys = filter_keys.select(key)
    if estimated_bytes(keys) <= broadcast_limit(rows):
        return rows.join(keys, key, "left_semi")
    return rows


def get_salt_count(rows: DataFrame, share: float) -> int:
    """Return the number of salt buckets for a key with the given fraction of the rows."""
    return math.ceil(_SALTS_PER_TASK * shuffle_tasks(rows) * share)


def salt_column(rows: DataFrame, num_salts: Column) -> Column:
    """Return a column that assigns each row to one of ``num_salts`` salt buckets.

    Hashing the input partition id spreads out exact duplicates. Unlike a random number or a row
    position, both the partition id and the row values are stable across task retries.
    """
    return pmod(xxhash64(spark_partition_id(), *rows.columns), num_salts).cast("int")


def frequent_values(
    rows: DataFrame, value: Column, least_share: float
) -> dict[Any, float]:
    """Map each value whose share of a sample exceeds ``least_share`` to that share.

    Returned values are never null and occur in at least two sampled rows.
    """
    file_sample, file_fraction = _sample_files(rows)
    fraction = _SAMPLE_BYTES / max(input_bytes(rows) * file_fraction, 1)
    counts = dict(
        file_sample.select(value.alias("value"))
        .sample(min(1.0, max(fraction, _LEAST_SAMPLE_SHARE)), seed=0)
        .rollup("value")
        .count()
        .orderBy(desc("count"))
        .take(math.ceil(1 / least_share) + 1)
    )
    total = counts.pop(None, 0)
    threshold = max(least_share * total, 1)
    return {
        value: count / total for value, count in counts.items() if count > threshold
    }


def _sample_files(rows: DataFrame) -> tuple[DataFrame, float]:
    """Return the rows from a bounded subset of input files, and the fraction of files selected.

    ``sample`` alone would read every file. Filtering on the file path prunes files before reading.
    """
    num_buckets = math.ceil(len(rows._jdf.inputFiles()) / SAMPLE_FILES)
    if num_buckets <= 1:
        return rows, 1.0
    try:
        file_path = rows.metadataColumn("_metadata").file_path
    except AnalysisException:
        # File metadata is unavailable after a join, union or aggregation.
        return rows, 1.0
    return rows.filter(pmod(xxhash64(file_path), num_buckets) == 0), 1 / num_buckets
