"""Streaming jobs. Each stores a table and checkpoint in ``output_dir`` and resumes from there.

Records can be entered years after the recovery and must all be counted, so there is no watermark.
Spark's state store therefore holds only bounded state: seven counts per stratum. The other jobs
are stateless; they aggregate each micro-batch and the table merges the partial aggregates. Batches
are aggregated before they are joined to the strata, so a stratum with most of the fish does not
skew the join. Only the strata that exist when a stream starts are used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tagtally.codes import COUNTED_TYPES, ENTRY_ORDER, SCOPE, TYPE_COLUMNS
from tagtally.functions.coded import unpivot_by_code, sum_counts_sql
from tagtally.functions.formulas import cast_adjustments, with_adjustments, with_factor
from tagtally.functions.stamps import utc_date
from tagtally.operators.counts import clip_count_aggs, type_count_aggs, with_mark
from tagtally.operators.estimates import IS_DECODED
from tagtally.operators.factors import EXPANDED_ALONE
from tagtally.sources.tables import Tables
from tagtally.streaming.arrivals import (
    StreamConfig,
    read_recovery_fish_stream,
    upsert_stream,
    upsert_aggregated_stream,
)
from tagtally.streaming.tables import (
    WEEKLY_KEY_COLUMNS,
    claim_table,
    latest_entries,
    open_table,
    summed,
)

# A fish entered more than this many days after its recovery counts as late.
LATE_AFTER_DAYS = 90


def stream_result_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert running counts into a copy of ``expansion_result``. Rows are never deleted."""
    tables = Tables(spark, data_dir)
    strata = tables.strata

    def build_results(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.join(strata, "expansion_id", "left_semi")
            .select(
                "expansion_id",
                unpivot_by_code("result_type_code", recovery_count=TYPE_COLUMNS),
            )
            .filter("recovery_count > 0")
            .withColumn("refreshed", lit(True))
        )

    table = claim_table("results", tables, output_dir)
    table.start_from(tables["expansion_result"].withColumn("refreshed", lit(False)))
    return upsert_aggregated_stream(
        _aggregate_running_counts(tables, pace), build_results, table, pace
    )


def stream_factor_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain in-season adjustments and factors for unpooled strata that have recoveries."""
    tables = Tables(spark, data_dir)
    expandable_strata = tables.strata.filter(
        f"{EXPANDED_ALONE} AND pooled_expansion_id IS NULL"
    )

    def compute_factors(counts_df: DataFrame) -> DataFrame:
        adjusted_df = with_adjustments(
            counts_df.join(expandable_strata, "expansion_id")
        )
        return cast_adjustments(with_factor(adjusted_df)).withColumn(
            "fish", expr(sum_counts_sql(COUNTED_TYPES))
        )

    table = claim_table("factors", tables, output_dir)
    return upsert_aggregated_stream(
        _aggregate_running_counts(tables, pace), compute_factors, table, pace
    )


def stream_mark_class_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain running fish counts by adipose clip class for each scope."""
    tables = Tables(spark, data_dir)
    strata = tables.strata.select("expansion_id", *SCOPE)
    mark_lut = tables["mark_lut"]

    def count_by_clip_class(batch_df: DataFrame) -> DataFrame:
        stratum_counts = (
            with_mark(batch_df, mark_lut)
            .groupBy("expansion_id")
            .agg(*clip_count_aggs(), expr("count_if(clip_status IS NULL) AS unclassed"))
        )
        return summed(
            SCOPE, stratum_counts.join(strata, "expansion_id").drop("expansion_id")
        )

    fish_stream = read_recovery_fish_stream(tables, pace).select(
        "expansion_id", "external_mark_id"
    )
    return upsert_stream(
        fish_stream,
        count_by_clip_class,
        claim_table("mark_classes", tables, output_dir),
        pace,
    )


def stream_weekly_recoveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Count fish by recovery week, fishery and species. Late records update past weeks."""
    tables = Tables(spark, data_dir)
    strata = tables.strata.select("expansion_id", "fishery_id", "species_id")
    is_late = (
        f"datediff({utc_date('create_datetime')}, recovery_date) > {LATE_AFTER_DAYS}"
    )

    def count_by_week(batch_df: DataFrame) -> DataFrame:
        week_start = expr("trunc(recovery_date, 'week') AS week_start")
        stratum_counts = batch_df.groupBy("expansion_id", week_start).agg(
            expr("count(*) AS fish"),
            expr(f"count_if({IS_DECODED}) AS decoded"),
            expr(f"count_if({is_late}) AS late"),
        )
        return summed(
            WEEKLY_KEY_COLUMNS,
            stratum_counts.join(strata, "expansion_id").drop("expansion_id"),
        )

    fish_stream = (
        read_recovery_fish_stream(tables, pace)
        .filter("recovery_date IS NOT NULL")
        .select("expansion_id", "result_type_code", "recovery_date", "create_datetime")
    )
    return upsert_stream(
        fish_stream, count_by_week, claim_table("weeks", tables, output_dir), pace
    )


def stream_latest_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Deduplicate recoveries, keeping the latest entry and the entry count for each.

    Timestamp ties are broken by result type, stratum and tag code, so the result does not depend
    on arrival order.
    """
    tables = Tables(spark, data_dir)
    entry_stream = read_recovery_fish_stream(tables, pace).selectExpr(
        "recovery_id", *ENTRY_ORDER, "1L AS entries"
    )
    return upsert_stream(
        entry_stream,
        latest_entries,
        claim_table("recoveries", tables, output_dir),
        pace,
    )


def read_stream_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a streaming job's output table. Safe to call while the job is running."""
    return open_table(spark, output_dir).read()


def _aggregate_running_counts(tables: Tables, pace: StreamConfig) -> DataFrame:
    fish_stream = read_recovery_fish_stream(tables, pace).filter(
        f"result_type_code IN {COUNTED_TYPES}"
    )
    return fish_stream.groupBy("expansion_id").agg(*type_count_aggs())
