"""Pool proposals: groups of consecutive periods that together reach a target sampling rate.

The algorithm is greedy and sequential: scan a series in order, and close the current group as soon
as it meets the target. Short series are scanned in a single pass. Longer series are split into
chunks of bounded size (the ``piece`` column). A chunk depends on earlier chunks only through its
carry, the totals of the group that is still open when it starts. Once the carries are known, the
chunks are scanned in parallel.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from tagtally.codes import SCOPE
from tagtally.operators.factors import IS_SAMPLED
from tagtally.operators.joins import join_parent
from tagtally.sources.files import IterativeMaterializer, materialize

SERIES = (*SCOPE, "expansion_location_code", "time_period_type_code")
PIECE_SIZE = 1024

_GROUP_TOTALS = {
    "group_id": "min_by(expansion_id, place)",
    "members": "count(*)",
    "total_catch": "sum(catch)",
    "total_sample": "sum(sample)",
    "total_surplus": "sum(surplus)",
}


def propose_pools(
    strata: DataFrame, target: Fraction, piece_size: int = PIECE_SIZE
) -> DataFrame:
    """Assign each sampled stratum with a non-null period to a proposed group.

    A group takes the id of its first stratum. A group still open at the end of its series is
    merged into the previous group, if any, which may then fall below the target.
    """
    rows = (
        strata.filter(f"{IS_SAMPLED} AND time_period_number IS NOT NULL")
        .selectExpr(
            f"struct({', '.join(SERIES)}) AS series",
            "time_period_number",
            "expansion_id",
            "coalesce(catch_count, 0) AS catch",
            "coalesce(tag_checked_count, 0) AS sample",
        )
        .selectExpr(
            "*",
            f"{target.denominator} * sample - {target.numerator} * catch AS surplus",
        )
    )
    long_series = (
        rows.groupBy("series").count().filter(f"count > {piece_size}").select("series")
    )
    if long_series.isEmpty():
        grouped = _group_short_series(rows)
    else:
        long_series = materialize(long_series)
        grouped = _group_short_series(
            join_parent(rows, long_series, "series", "left_anti")
        ).unionByName(
            _group_long_series(
                join_parent(rows, long_series, "series", "left_semi"), piece_size
            )
        )
    target_met = expr("total_sample > 0 AND total_surplus >= 0")
    return grouped.withColumn("target_met", target_met).drop("total_surplus")


def _group_short_series(rows: DataFrame) -> DataFrame:
    series = _collect_chunks(rows, "series").selectExpr(
        "*", f"{_state_sql()} AS carry", "0 AS rows_before"
    )
    labelled = _assign_group_numbers(
        series, closed_before="0", closed_in_all="walk.state.closed"
    )
    return labelled.selectExpr(
        "expansion_id",
        *(
            f"{agg} OVER (PARTITION BY series, group_number) AS {name}"
            for name, agg in _GROUP_TOTALS.items()
        ),
    )


def _group_long_series(rows: DataFrame, piece_size: int) -> DataFrame:
    # The sort keys are unique, so row numbering is deterministic across task retries.
    sort_keys = ("series", "time_period_number", "expansion_id")
    numbered = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("piece", expr(f"monotonically_increasing_id() div {piece_size}"))
    )
    chunks = materialize(_collect_chunks(numbered, "series", "piece"))
    with_carries = chunks.join(_compute_carries(chunks), ["series", "piece"])
    labelled = materialize(
        _assign_group_numbers(with_carries, "closed_before", "closed_in_all")
    )
    keys = ["series", "group_number"]
    totals = labelled.groupBy(*keys).agg(
        *(expr(f"{agg} AS {name}") for name, agg in _GROUP_TOTALS.items())
    )
    return join_parent(labelled.select(*keys, "expansion_id"), totals, keys).drop(*keys)


def _compute_carries(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's exact carry by fixed-point iteration.

    Each iteration resolves at least one more chunk of every series. Unless counts are negative,
    the first resolves them all, regardless of series length, and the second confirms convergence.
    """
    cols = ("series", "piece", "piece_rows", "piece_sample", "piece_surplus")
    scan_sql = (
        f"aggregate(strata, carry, (state, row) -> {_next_state_sql('state')}) AS final"
    )
    initial = chunks.selectExpr(
        *cols, f"{_state_sql()} AS carry", f"{_state_sql()} AS final"
    )
    carries = _next_guesses(initial)
    materializer = IterativeMaterializer()
    while True:
        scanned = chunks.join(carries, ["series", "piece"]).selectExpr(
            *cols, "carry", scan_sql
        )
        carries = materializer.advance(_next_guesses(scanned))
        if carries.filter("revised").isEmpty():
            return carries


def _next_guesses(scanned: DataFrame) -> DataFrame:
    """Re-estimate each chunk's carry as the totals since the last group boundary before it.

    Boundaries come from each chunk's ``final`` state and are identified by the series' cumulative
    surplus and sample. These grow from one boundary to the next, so the maximum is the latest. The
    windows process only one small row per chunk.
    """
    window = "(PARTITION BY series ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    boundary = """if(final.closed > 0, struct(
        surplus_before + piece_surplus - final.surplus AS surplus,
        sample_before + piece_sample - final.sample AS sample), NULL)"""
    carry = _state_sql(
        sample="sample_before - coalesce(last_closing.sample, 0)",
        surplus="surplus_before - coalesce(last_closing.surplus, 0)",
    )
    return (
        scanned.selectExpr(
            "*",
            *(
                f"coalesce(sum(piece_{name}) OVER {window}, 0) AS {name}_before"
                for name in ("rows", "sample", "surplus")
            ),
        )
        .selectExpr("*", f"max({boundary}) OVER {window} AS last_closing")
        .selectExpr(
            "series",
            "piece",
            "rows_before",
            f"coalesce(sum(final.closed) OVER {window}, 0) AS closed_before",
            "sum(final.closed) OVER (PARTITION BY series) AS closed_in_all",
            f"carry <> {carry} AS revised",
            f"{carry} AS carry",
        )
    )


def _collect_chunks(rows: DataFrame, *chunk_keys: str) -> DataFrame:
    """Aggregate to one row per chunk, with a sorted array of its strata and their totals."""
    stratum = struct("time_period_number", "expansion_id", "catch", "sample", "surplus")
    return rows.groupBy(*chunk_keys).agg(
        sort_array(collect_list(stratum)).alias("strata"),
        expr("count(*) AS piece_rows"),
        expr("sum(sample) AS piece_sample"),
        expr("sum(surplus) AS piece_surplus"),
    )


def _assign_group_numbers(
    chunks: DataFrame, closed_before: str, closed_in_all: str
) -> DataFrame:
    """Scan each chunk from its carry, assigning each stratum a ``place`` and ``group_number``."""
    scan_sql = f"""aggregate(
        strata,
        struct(carry AS state, CAST(array() AS array<bigint>) AS closed),
        (walk, row) -> struct(
            {_next_state_sql("walk.state")} AS state,
            concat(walk.closed, array(walk.state.closed)) AS closed))"""
    return (
        chunks.withColumn("walk", expr(scan_sql))
        .selectExpr(
            "series",
            "rows_before",
            f"{closed_before} AS first_group",
            f"greatest({closed_in_all} - 1, 0) AS last_group",
            "posexplode(arrays_zip(strata, walk.closed)) AS (position, row)",
        )
        .selectExpr(
            "series",
            "row.strata.*",
            "rows_before + position AS place",
            "least(first_group + row.closed, last_group) AS group_number",
        )
    )


def _state_sql(closed: str = "0L", sample: str = "0L", surplus: str = "0L") -> str:
    """Return SQL for the scan state: the number of closed groups and the open group's totals."""
    return f"struct({closed} AS closed, {sample} AS sample, {surplus} AS surplus)"


def _next_state_sql(state: str) -> str:
    """Return SQL for the state after adding the stratum ``row`` to the open group."""
    sample = f"{state}.sample + row.sample"
    surplus = f"{state}.surplus + row.surplus"
    closed_sql = _state_sql(f"{state}.closed + 1")
    open_sql = _state_sql(f"{state}.closed", sample, surplus)
    return f"if({sample} > 0 AND {surplus} >= 0, {closed_sql}, {open_sql})"
