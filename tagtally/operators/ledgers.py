"""Ledgers: the common output format of all merges.

A ledger has one row for each stored row of a table and for each row that the merge inserts. It
holds the table's columns with their new values, ``old_<column>`` for each column that the merge
may change, and ``action``: 'keep', 'insert', 'update' or 'delete'. The next state of the table,
its history, a dry run and a database update are all filters on that one DataFrame, so they stay
consistent and none of them repeats the join. A row with a null action is not part of the table,
and only reports a finding.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, explode, lit, sequence, struct, when

from tagtally.functions.coded import value_for_code
from tagtally.operators import joins
from tagtally.sources.schemas import SCHEMAS, UPDATED_COLUMNS


def remaining(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that exist after the merge."""
    return ledger.filter("action <> 'delete'")


def changes(ledger: DataFrame) -> DataFrame:
    """Return the ledger's inserts, updates and deletes."""
    return ledger.filter("action <> 'keep'")


def apply_ledger(ledger: DataFrame, table: str) -> DataFrame:
    """Return the state of the table after the merge."""
    return remaining(ledger).select(*SCHEMAS[table].names)


def update_if_different(table: str) -> Column:
    """Return 'update' if any column changed, using null-safe comparison, and 'keep' otherwise."""
    unchanged = " AND ".join(
        f"{name} <=> old_{name}" for name in UPDATED_COLUMNS[table]
    )
    return F.expr(f"if({unchanged}, 'keep', 'update')")


def count_actions(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Count the changes and the rows before and after the merge for each table, even if empty."""
    counts = [
        ledger.selectExpr(
            f"'{table}' AS table_name",
            "count_if(action <> 'insert') AS rows_before",
            "count_if(action = 'insert') AS inserted",
            "count_if(action = 'update') AS updated",
            "count_if(action = 'delete') AS deleted",
            "count_if(action <> 'delete') AS rows_after",
        )
        for table, ledger in sorted(ledgers.items())
    ]
    return reduce(DataFrame.unionByName, counts)


def match_cells(
    stored: DataFrame,
    targets: DataFrame,
    key: str,
    code: str,
    columns: Mapping[int, str],
    fill_condition: str = "true",
    partition_cols: Sequence[str] = (),
    may_be_hot: bool = True,
) -> DataFrame:
    """Match stored rows to their target values, in one scan and at most one shuffle.

    ``targets`` has one row per key, and ``columns`` maps each code to the column with its target
    value (a *cell*). The result has one row per stored row, flagged ``is_stored``, and one per
    cell. Each has the columns of both sides, with stored values taking precedence for shared
    names, and the ``target`` for its code. ``is_filled`` is true if a stored row with the cell's
    code satisfies the SQL predicate ``fill_condition``. ``has_several`` is true if more than one
    row fills the target's cells.

    Uses a union rather than a join, since a full outer join can't be split on a hot key. No
    shuffle is needed if both sides are bucketed by the key, or by ``partition_cols``, which the key
    must determine. Stored rows are sampled for hot keys; pass ``may_be_hot=False`` to skip this
    when there are known to be none.
    """
    keys = [*partition_cols, key]
    row_cols, parent_cols = (df.drop(*keys).columns for df in (stored, targets))
    codes = ", ".join(map(str, columns))
    # Encode each key's filled cells as a bitmask. Bit 0 is for rows that fill no cell.
    cell_mask = F.expr(
        f"shiftleft(1, if({code} IN ({codes}) AND {fill_condition}, {code}, 0))"
    )
    rows, parents = _salt_hot_cells(
        stored.select(*keys, struct(*row_cols).alias("row"), cell_mask.alias("cells")),
        targets.select(*keys, struct(*parent_cols).alias("parent")),
        key,
        may_be_hot,
    )
    window = f"OVER (PARTITION BY {', '.join(keys)}, piece)"
    exprs = {col: f"parent.{col}" for col in parent_cols} | {
        col: f"row.{col}" for col in row_cols
    }
    exprs |= {
        col: f"if(is_stored, row.{col}, parent.{col})"
        for col in {*row_cols} & {*parent_cols}
    }
    return (
        rows.unionByName(parents, allowMissingColumns=True)
        .selectExpr(
            *keys,
            "row",
            "piece",
            "row IS NOT NULL AS is_stored",
            f"first(parent, true) {window} AS parent",
            f"bit_or(cells) {window} AS filled",
            f"sum(if(cells <= 1, 0, if(row IS NULL, 2, 1))) {window} > 1 AS has_several",
        )
        .filter("is_stored OR piece = 0")
        .withColumn(
            code, F.expr(f"explode(if(is_stored, array(row.{code}), array({codes})))")
        )
        .selectExpr(
            *keys,
            code,
            *(f"{expr} AS {col}" for col, expr in exprs.items() if col != code),
            "is_stored",
            f"CASE WHEN {code} IN ({codes}) THEN getbit(filled, {code}) = 1 END AS is_filled",
            "has_several",
        )
        .withColumn("target", value_for_code(code, columns))
    )


def _salt_hot_cells(
    rows: DataFrame, parents: DataFrame, key: str, may_be_hot: bool
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a salt bucket, ``piece``, and replicate each parent to its key's buckets.

    Only rows of cells that sampling identifies as hot move out of bucket 0. The parent's ``cells``
    bitmask marks those cells as filled by several rows, so bucket 0 retains the key's full state.
    """
    shares = {}
    if may_be_hot and joins.input_bytes(rows) > joins.broadcast_limit(rows):
        least_share = 0.25 / joins.shuffle_tasks(rows)
        shares = joins.frequent_values(rows, struct(key, "cells"), least_share)
    hot_masks, salt_counts = Counter(), Counter()
    for (key_value, cell_mask), share in shares.items():
        if key_value is not None:
            hot_masks[key_value] |= cell_mask
            salt_counts[key_value] += joins.get_salt_count(rows, share)
    if not hot_masks:
        unsalted_exprs = ("*", "0 AS piece")
        return rows.selectExpr(*unsalted_exprs), parents.selectExpr(
            *unsalted_exprs, "0 AS cells"
        )

    def get_by_key(mapping: Counter) -> Column:
        map_col = create_map(
            *(lit(item) for entry in mapping.items() for item in entry)
        )
        return when(F.col(key).isin(*mapping), map_col[F.col(key)]).otherwise(0)

    is_hot = F.col("cells").bitwiseAND(get_by_key(hot_masks)) != 0
    salt = when(is_hot, 1 + joins.salt_column(rows, get_by_key(salt_counts))).otherwise(
        0
    )
    all_salts = explode(sequence(lit(0), get_by_key(salt_counts)))
    replicated = parents.withColumn("cells", get_by_key(hot_masks)).withColumn(
        "piece", all_salts
    )
    return rows.withColumn("piece", salt), replicated
