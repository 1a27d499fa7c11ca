"""DuckDB SQL reference queries for ``merges``.

Queries that depend on an upstream stage's output are parameterized by table name, so that
``run_sql`` can chain the stages.
"""

from tagtally.functions.formulas_sql import CLASSIFIED_FISH, RESULT_TYPES, factor
from tagtally.plans.stages_sql import (
    ADJUSTED_POOLS,
    FACTOR_INPUTS,
    POOL_STAGE_STATUS,
    RECOUNTED_PAIRS,
    pool_adjustments_sql,
    stratum_adjustments_sql,
)


def _adjustment_sync_sql(
    table: str, key: str, derived_sql: str, cleared: str, mergeable: str
) -> str:
    return f"""
    WITH derived AS ({derived_sql}),
    fresh AS (
        SELECT {key}, unnest([8, 3, 4])::BIGINT AS result_type_code,
               unnest([adj8, adj3, adj4]) AS qty
        FROM derived WHERE {mergeable}
    ), left_over AS (
        SELECT * FROM {table} WHERE {key} NOT IN ({cleared})
    )
    SELECT id AS stored_id, {key}, result_type_code,
           if(s.adjustment_qty > 1 AND qty > 1, qty, s.adjustment_qty) AS adjustment_qty,
           if(s.adjustment_qty > 1 AND qty <> s.adjustment_qty, 'update', 'keep') AS action
    FROM left_over s LEFT JOIN fresh USING ({key}, result_type_code)
    WHERE (s.adjustment_qty > 1 AND qty = 1) IS NOT TRUE
    UNION ALL
    SELECT NULL, {key}, result_type_code, qty, 'insert'
    FROM fresh
    ANTI JOIN (FROM left_over WHERE adjustment_qty IS NOT NULL) USING ({key}, result_type_code)
    WHERE qty > 1"""


def pooled_adjustment_sync_sql(results_table: str) -> str:
    cleared = f"""
        SELECT pooled_expansion_id FROM derived WHERE t3 + t4 + t8 = 0
        UNION SELECT pooled_expansion_id FROM expansion
        WHERE pooled_expansion_id IN {ADJUSTED_POOLS}
          AND id NOT IN (SELECT expansion_id FROM {results_table})"""
    derived_sql = pool_adjustments_sql(results_table)
    return _adjustment_sync_sql(
        "pooled_adjustment", "pooled_expansion_id", derived_sql, cleared, "true"
    )


def stratum_adjustment_sync_sql(results_table: str) -> str:
    return _adjustment_sync_sql(
        "expansion_adjustment",
        "expansion_id",
        stratum_adjustments_sql(results_table),
        cleared="SELECT expansion_id FROM derived WHERE t3 + t4 + t8 = 0",
        mergeable="t3 + t4 + t8 <> 0",
    )


def purged_results_sql(results_table: str) -> str:
    return f"""
    SELECT r.* FROM {results_table} r JOIN expansion e ON e.id = r.expansion_id
    WHERE category_code IN (1, 2) AND pooled_expansion_id IS NULL
    QUALIFY sum(if(result_type_code IN {RESULT_TYPES}, coalesce(recovery_count, 0), 0))
        OVER (PARTITION BY e.id) = 0"""


def factor_update_sql(inputs_sql: str) -> str:
    factor_expr = factor("i.catch_count", "i.tag_checked_count", "i.awareness_qty")
    return f"""
    SELECT e.id AS expansion_id, expansion_factor_qty AS old_factor,
           if(i.source IS NULL, expansion_factor_qty, {factor_expr}) AS new_factor,
           old_factor IS DISTINCT FROM new_factor AS changed
    FROM expansion e LEFT JOIN ({inputs_sql}) i ON i.expansion_id = e.id"""


def snout_count_update_sql(results_table: str) -> str:
    return f"""
    SELECT expansion_id, old_snouts, result_total,
           if(old_snouts <> result_total, result_total, old_snouts) AS snout_count,
           coalesce(old_snouts <> result_total, false) AS changed
    FROM (
        SELECT e.id AS expansion_id, snout_count AS old_snouts,
               sum(recovery_count)::BIGINT AS result_total
        FROM expansion e LEFT JOIN {results_table} r ON r.expansion_id = e.id GROUP BY ALL)"""


RESULT_SYNC = f"""
SELECT coalesce(r.expansion_id, p.id) AS expansion_id,
       coalesce(r.result_type_code, p.code) AS result_type_code,
       if(new_count > 0, new_count, r.recovery_count) AS recovery_count,
       CASE WHEN r.expansion_id IS NULL THEN 'insert'
            WHEN new_count > 0 AND new_count IS DISTINCT FROM r.recovery_count THEN 'update'
            ELSE 'keep' END AS action
FROM expansion_result r
FULL JOIN {RECOUNTED_PAIRS} p ON p.id = r.expansion_id AND p.code = r.result_type_code
WHERE (new_count = 0 AND (r.expansion_id IS NULL OR r.recovery_count > 0)) IS NOT TRUE
"""

# CTEs for counts by clip status, detected tags per stratum, and each stored mark's merge action.
_MARK_ACTION_CTES = f"""
WITH counted AS (
    SELECT expansion_id, status, count(*) AS fish
    FROM {CLASSIFIED_FISH} WHERE status IS NOT NULL GROUP BY ALL
), strata AS (
    SELECT e.id, EXISTS (FROM counted c WHERE c.expansion_id = e.id) AS marked,
           count(t.id) AS tags, min(t.id) AS tag_id
    FROM expansion e LEFT JOIN checked_tag t ON t.expansion_id = e.id AND detected_code = 1
    GROUP BY e.id
), fates AS (
    SELECT m.*, t.expansion_id, c.fish,
           CASE WHEN s.id IS NULL THEN NULL WHEN NOT marked THEN 'delete'
                WHEN tags > 1 OR adipose_clip_status_code NOT BETWEEN 1 AND 4 THEN NULL
                WHEN c.fish IS NULL THEN 'delete' WHEN c.fish <> fish_count THEN 'update'
           END AS cause
    FROM checked_mark m
    LEFT JOIN checked_tag t ON t.id = m.checked_tag_id
    LEFT JOIN strata s ON s.id = if(detected_code = 1, t.expansion_id, NULL)
    LEFT JOIN counted c ON c.expansion_id = s.id AND c.status = adipose_clip_status_code
)"""

CHECKED_MARK_SYNC = f"""
{_MARK_ACTION_CTES}
SELECT id AS stored_id, checked_tag_id AS stored_tag_id, expansion_id, adipose_clip_status_code,
       if(cause = 'update', fish, fish_count) AS fish_count, coalesce(cause, 'keep') AS action
FROM fates WHERE cause IS DISTINCT FROM 'delete'
UNION ALL
SELECT NULL, s.tag_id, s.id, c.status, c.fish, 'insert'
FROM strata s JOIN counted c ON c.expansion_id = s.id
WHERE tags <= 1 AND NOT EXISTS (
    FROM checked_mark m WHERE m.checked_tag_id = s.tag_id AND m.adipose_clip_status_code = c.status)
"""

CHECKED_MARK_HISTORY = f"""
{_MARK_ACTION_CTES}
SELECT id AS checked_mark_id, checked_tag_id, adipose_clip_status_code, fish_count,
       create_datetime, create_user, modify_datetime, modify_user, cause,
       TIMESTAMPTZ '2024-01-01 00:00:00+00' AS create_history_datetime
FROM fates WHERE cause IS NOT NULL
"""

POOL_SYNC = f"""
WITH fresh AS (
    SELECT pooled_expansion_id AS id, min(time_period_number) AS first_period,
           max(time_period_number) AS last_period, sum(catch_count)::BIGINT AS caught,
           sum(tag_checked_count)::BIGINT AS checked
    FROM expansion JOIN ({POOL_STAGE_STATUS}) USING (run_year, fishery_id, species_id)
    WHERE status = 'ready' AND pooled_data_indicator GROUP BY pooled_expansion_id
), compared AS (
    SELECT *, coalesce(first_period <> period_begin_number OR last_period <> period_end_number
        OR caught <> pooled_catch_count OR checked <> pooled_tag_checked_count, false) AS edited
    FROM pooled_expansion LEFT JOIN fresh USING (id)
)
SELECT id, period_begin_number, if(edited, last_period, period_end_number) AS period_end_number,
       if(edited, caught, pooled_catch_count) AS pooled_catch_count,
       if(edited, NULL, pooled_catch_coefficient_of_variation_qty)
           AS pooled_catch_coefficient_of_variation_qty,
       if(edited, checked, pooled_tag_checked_count) AS pooled_tag_checked_count, edited
FROM compared
"""

POOLED_ADJUSTMENT_SYNC = pooled_adjustment_sync_sql("expansion_result")

STRATUM_ADJUSTMENT_SYNC = stratum_adjustment_sync_sql("expansion_result")

RESULT_PURGE_ZERO = purged_results_sql("expansion_result")

FACTOR_UPDATE = factor_update_sql(FACTOR_INPUTS)

SNOUT_COUNT_UPDATE = snout_count_update_sql("expansion_result")
