"""DuckDB SQL equivalents of ``run``, built by chaining the ``merges_sql`` stages as CTEs."""

from tagtally.functions.formulas_sql import (
    max_adjustment_sql,
    max_adjustment_columns_sql,
)
from tagtally.plans import (
    checks_sql,
    merges_sql,
    monitoring_sql,
    previews_sql,
    stages_sql,
)

_FACTOR_INPUTS = stages_sql.factor_inputs_sql(
    "pools", "pool_adjustments", "own_adjustments"
)

# These stages depend only on the strata being processed.
_RECOUNT_CTES = f"""
    recounted AS MATERIALIZED ({merges_sql.RESULT_SYNC}),
    marks AS MATERIALIZED ({merges_sql.CHECKED_MARK_SYNC}),
    tag_changes AS MATERIALIZED ({previews_sql.CHECKED_TAG_CHANGES}),
    pools AS MATERIALIZED ({merges_sql.POOL_SYNC}),
    own_adjustments AS MATERIALIZED ({merges_sql.stratum_adjustment_sync_sql("recounted")}),
    results AS MATERIALIZED (
        FROM recounted EXCEPT ALL ({merges_sql.purged_results_sql("recounted")})),
    tags AS (
        SELECT id, expansion_id, 'keep' AS action FROM checked_tag
        WHERE id NOT IN (SELECT stored_tag_id FROM tag_changes WHERE action = 'delete')
        UNION ALL SELECT NULL, expansion_id, action FROM tag_changes WHERE action = 'insert')"""

_POOL_ADJUSTMENTS = merges_sql.pooled_adjustment_sync_sql("recounted")

_EXPANSION_CTES = f"""
    strata AS MATERIALIZED (
        SELECT e.* EXCLUDE (snout_count), old_factor, new_factor, old_snouts, result_total,
               s.snout_count, f.changed OR s.changed AS changed
        FROM expansion e
        JOIN ({merges_sql.factor_update_sql(_FACTOR_INPUTS)}) f ON f.expansion_id = e.id
        JOIN ({merges_sql.snout_count_update_sql("results")}) s ON s.expansion_id = e.id)"""

FULL_RUN_CTES = f"WITH {_RECOUNT_CTES}, pool_adjustments AS MATERIALIZED ({_POOL_ADJUSTMENTS}), {_EXPANSION_CTES}"

_FINAL_ADJUSTMENTS = ", ".join(f"""if(e.pooled_expansion_id IS NULL,
        {max_adjustment_sql("own_adjustments", "expansion_id", "e.id", code)},
        {max_adjustment_sql("pool_adjustments", "pooled_expansion_id", "e.pooled_expansion_id", code)}
    ) AS adj{code}""" for code in (8, 3, 4))

_OUTCOMES = f"""
SELECT e.id AS expansion_id, snout_count, new_factor AS expansion_factor_qty, result_total,
       (SELECT sum(fish_count)::BIGINT FROM marks m LEFT JOIN checked_tag t ON t.id = stored_tag_id
        WHERE m.expansion_id = e.id AND coalesce(detected_code, 1) = 1) AS marked_fish,
       pooled_catch_count, {_FINAL_ADJUSTMENTS}
FROM strata e LEFT JOIN pools p ON p.id = e.pooled_expansion_id
"""

EXPANSION_RUN = f"{FULL_RUN_CTES} {_OUTCOMES}"

# A CTE shadows ``expansion`` so the stages read only in-scope strata. Pool adjustments also read
# the other strata, with a null category, so they count as members but add no pools to the run.
EXPANSION_RUN_SCOPED = f"""
WITH flagged AS MATERIALIZED (
    SELECT *, run_year = 2018 AND fishery_id IN (SELECT id FROM fishery_lut WHERE code = '45')
              AND species_id IN (SELECT id FROM species_lut WHERE code = '1') AS in_scope
    FROM expansion)
FROM (
    WITH expansion AS (FROM flagged WHERE in_scope), {_RECOUNT_CTES},
    pool_adjustments AS MATERIALIZED (
        WITH expansion AS (
            SELECT * REPLACE (if(in_scope, category_code, NULL) AS category_code) FROM flagged)
        FROM ({_POOL_ADJUSTMENTS})),
    {_EXPANSION_CTES} {_OUTCOMES})
"""

# Pools never span groups of linked scopes, so the result is a subset of the full run's rows.
EXPANSION_RUN_STALE = f"""
WITH due AS (
    SELECT run_year, fishery_id, species_id FROM ({monitoring_sql.LINKED_SCOPE_GROUPS})
    LEFT JOIN ({checks_sql.STALE_SCOPES}) USING (run_year, fishery_id, species_id)
    QUALIFY count(total_gap) OVER (PARTITION BY group_year, group_fishery_id, group_species_id) > 0)
FROM ({EXPANSION_RUN}) WHERE expansion_id IN (SELECT id FROM expansion NATURAL JOIN due)
"""

EXPANSION_RUN_RESTART = f"""
{FULL_RUN_CTES}, history AS MATERIALIZED ({merges_sql.CHECKED_MARK_HISTORY})
SELECT id AS expansion_id, snout_count, new_factor AS expansion_factor_qty,
       (SELECT count(*) FROM results r WHERE r.expansion_id = e.id) AS result_rows,
       (SELECT count(*) FROM tags t WHERE t.expansion_id = e.id) AS tag_rows,
       (SELECT count(*) FROM marks m WHERE m.expansion_id = e.id) AS mark_rows,
       (SELECT count(*) FROM history h JOIN checked_tag t ON t.id = h.checked_tag_id
        WHERE t.expansion_id = e.id) AS history_rows
FROM strata e
"""

_FINAL_ROWS = {
    "expansion": "(SELECT if(changed, 'update', 'keep') AS action FROM strata)",
    "expansion_result": "results",
    "checked_tag": "tags",
    "checked_mark": "marks",
    "pooled_expansion": """(
        SELECT if(id IN (SELECT id FROM (
            SELECT * EXCLUDE (edited) FROM pools EXCEPT FROM pooled_expansion
        )), 'update', 'keep') AS action FROM pools)""",
    "pooled_adjustment": "pool_adjustments",
    "expansion_adjustment": "own_adjustments",
}

_ACTION_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
           count(*) FILTER (action = 'insert') AS inserted,
           count(*) FILTER (action = 'update') AS updated, count(*) AS rows_after
    FROM {final_rows}""" for table, final_rows in _FINAL_ROWS.items())

EXPANSION_DRY_RUN = f"""
{FULL_RUN_CTES}
SELECT table_name, rows_before, inserted, updated, rows_before + inserted - rows_after AS deleted,
       rows_after
FROM ({_ACTION_COUNTS})
"""

CHANGE_REPORT = f"""
{FULL_RUN_CTES}
SELECT id AS expansion_id, run_year, fishery_id, species_id, category_code, catch_count,
       tag_checked_count AS old_sample, tag_checked_count AS new_sample,
       old_snouts, result_total AS new_snouts, old_factor, new_factor,
       old_adj8, new_adj8, old_adj3, new_adj3, old_adj4, new_adj4,
       awareness_qty AS old_awareness, awareness_qty AS new_awareness
FROM (
    SELECT *, {max_adjustment_columns_sql("expansion_adjustment", "expansion_id", "e.id", "old_")},
           {max_adjustment_columns_sql("own_adjustments", "expansion_id", "e.id", "new_")}
    FROM strata e)
WHERE old_snouts <> result_total
   OR [old_factor, old_adj8, old_adj3, old_adj4]
      IS DISTINCT FROM [new_factor, new_adj8, new_adj3, new_adj4]
"""

AFTER_SNAPSHOT = f"""
{FULL_RUN_CTES}
SELECT id AS expansion_id, run_year, fishery_id, species_id, category_code, catch_count,
       tag_checked_count, mark_checked_count, snout_count, awareness_qty,
       new_factor AS expansion_factor_qty, result_total,
       {max_adjustment_columns_sql("own_adjustments", "expansion_id", "e.id")}
FROM strata e
"""

ESTIMATE_IMPACT = f"""
{FULL_RUN_CTES}
SELECT run_year, fishery_id, species_id, count(*) AS observed,
       coalesce(sum(old_factor), 0)::DECIMAL(20, 2) AS old_estimate,
       coalesce(sum(new_factor), 0)::DECIMAL(20, 2) AS new_estimate,
       (new_estimate - old_estimate)::DOUBLE / nullif(old_estimate, 0)::DOUBLE AS relative_change
FROM recovery_fish f JOIN strata e ON e.id = f.expansion_id WHERE result_type_code = 1
GROUP BY run_year, fishery_id, species_id
"""
