"""Skew-resistant row numbering and deduplication that avoid sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tagtally.sources.files import materialize


def with_group_index(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based ``index`` within each ``group_key`` group, and the group size as ``total``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only a group's
    per-partition counts are summed in a single task. Ties get distinct indexes in arbitrary order.
    Range partitioning samples ``df`` before reading it, so it should be materialized. The group key
    must not be null.
    """
    # Including the input partition id lets range boundaries fall between tied rows.
    numbered = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(group_key, *order_by, "_origin")
        .sortWithinPartitions(group_key, *order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_stretch"),
            monotonically_increasing_id().alias("_counter"),
        )
    )
    window = Window.partitionBy(group_key)
    offsets = (
        numbered.groupBy(group_key, "_stretch")
        .agg(expr("count(*) AS size"), expr("max(_counter) + 1 AS end"))
        .select(
            group_key,
            "_stretch",
            (F.sum("size").over(window.orderBy("_stretch")) - col("end")).alias(
                "_shift"
            ),
            F.sum("size").over(window).alias("total"),
        )
    )
    return numbered.join(offsets, [group_key, "_stretch"]).select(
        *df.columns, expr("_counter + _shift AS index"), "total"
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], content_column: str
) -> DataFrame:
    """Keep one row per key, choosing the one with the smallest hash of ``content_column``.

    Spark also applies the per-key limit before the shuffle, which reduces skew from hot keys.
    """
    window = Window.partitionBy(*keys).orderBy(
        xxhash64(col(content_column).cast("string"))
    )
    return df.withColumn("_n", row_number().over(window)).filter("_n = 1").drop("_n")
