"""DuckDB SQL equivalents of ``previews``, computed by diffing the stored and merged tables."""

from tagtally.plans import merges_sql
from tagtally.plans.stages_sql import (
    MARK_CLASS_COUNTS,
    POOLED_TAG_ADJUSTMENTS,
    RECOUNTED_PAIRS,
    STRATUM_TAG_ADJUSTMENTS,
)

RESULT_CHANGES = f"""
SELECT p.id AS expansion_id, code AS result_type_code, recovery_count AS old_count, new_count,
       CASE WHEN new_count > 0 AND r.expansion_id IS NULL THEN 'insert'
            WHEN new_count > 0 AND new_count IS DISTINCT FROM recovery_count THEN 'update'
            WHEN new_count = 0 AND recovery_count > 0 THEN 'delete' END AS action
FROM {RECOUNTED_PAIRS} p
LEFT JOIN expansion_result r ON r.expansion_id = p.id AND r.result_type_code = p.code
WHERE action IS NOT NULL
"""

CHECKED_TAG_CHANGES = f"""
SELECT c.expansion_id, t.id AS stored_tag_id,
       CASE WHEN total = 0 AND t.id IS NOT NULL THEN 'delete'
            WHEN total > 0 AND t.id IS NULL THEN 'insert'
            WHEN count(*) OVER (PARTITION BY c.expansion_id) > 1 THEN 'conflict' END AS action,
       (SELECT count(*) FROM checked_mark m WHERE m.checked_tag_id = t.id) AS stored_marks
FROM ({MARK_CLASS_COUNTS}) c
LEFT JOIN checked_tag t ON t.expansion_id = c.expansion_id AND detected_code = 1
QUALIFY action IS NOT NULL
"""

MARK_TARGETS = f"""
WITH merged AS (
    SELECT c.*, t.id AS stored_tag_id FROM ({MARK_CLASS_COUNTS}) c
    LEFT JOIN checked_tag t ON t.expansion_id = c.expansion_id AND detected_code = 1
    WHERE total > 0 QUALIFY count(*) OVER (PARTITION BY c.expansion_id) = 1
)
SELECT *, EXISTS (
    FROM checked_mark m WHERE m.checked_tag_id = s.stored_tag_id
    AND m.adipose_clip_status_code = s.adipose_clip_status_code) AS is_stored
FROM (
    SELECT expansion_id, stored_tag_id, unnest([1, 2, 3, 4]) AS adipose_clip_status_code,
           unnest([clipped, not_clipped, clip_unknown, undeterminable]) AS fish_count
    FROM merged) s
"""

CHECKED_MARK_CHANGES = f"""
WITH merged AS MATERIALIZED ({merges_sql.CHECKED_MARK_SYNC})
SELECT expansion_id, stored_id, n.adipose_clip_status_code, m.fish_count AS old_count,
       n.fish_count AS new_count, action, stored_tag_id IS NULL AS with_tag
FROM merged n LEFT JOIN checked_mark m ON m.id = stored_id WHERE action <> 'keep'
UNION ALL
SELECT t.expansion_id, m.id, adipose_clip_status_code, fish_count, 0, 'delete', c.total = 0
FROM checked_mark m ANTI JOIN merged ON stored_id = m.id
JOIN checked_tag t ON t.id = m.checked_tag_id
JOIN ({MARK_CLASS_COUNTS}) c ON c.expansion_id = t.expansion_id
"""

POOLED_EDITS = f"""
SELECT n.* EXCLUDE (edited), o.period_begin_number AS old_period_begin_number,
       o.period_end_number AS old_period_end_number,
       o.pooled_catch_count AS old_pooled_catch_count,
       o.pooled_catch_coefficient_of_variation_qty AS old_pooled_catch_coefficient_of_variation_qty,
       o.pooled_tag_checked_count AS old_pooled_tag_checked_count
FROM ({merges_sql.POOL_SYNC}) n JOIN pooled_expansion o ON o.id = n.id WHERE edited
"""


def _adjustment_changes_sql(
    level: str, table: str, key: str, merged_sql: str, derived_sql: str
) -> str:
    return f"""(
    SELECT '{level}' AS level, coalesce(n.{key}, o.{key}) AS unit_id, o.id AS stored_id,
           coalesce(n.result_type_code, o.result_type_code) AS result_type_code,
           o.adjustment_qty AS old_qty, n.adjustment_qty AS new_qty,
           coalesce(n.action, 'delete') AS action,
           CASE WHEN '{level}' = 'pool' AND coalesce(n.{key}, o.{key}) IN (
                    SELECT e.pooled_expansion_id FROM expansion e
                    ANTI JOIN expansion_result r ON r.expansion_id = e.id) THEN 'incomplete_pool'
                WHEN coalesce(n.{key}, o.{key}) IN (
                    SELECT d.{key} FROM ({derived_sql}) d WHERE t3 + t4 + t8 = 0) THEN 'no_losses'
                ELSE 'new_value' END AS cause
    FROM {table} o FULL JOIN ({merged_sql}) n ON n.stored_id = o.id
    WHERE n.action IS DISTINCT FROM 'keep')"""


_POOL_CHANGES = _adjustment_changes_sql(
    "pool",
    "pooled_adjustment",
    "pooled_expansion_id",
    merges_sql.POOLED_ADJUSTMENT_SYNC,
    POOLED_TAG_ADJUSTMENTS,
)

_STRATUM_CHANGES = _adjustment_changes_sql(
    "stratum",
    "expansion_adjustment",
    "expansion_id",
    merges_sql.STRATUM_ADJUSTMENT_SYNC,
    STRATUM_TAG_ADJUSTMENTS,
)

ADJUSTMENT_CHANGES = f"{_POOL_CHANGES} UNION ALL {_STRATUM_CHANGES}"

FACTOR_CHANGES = (
    f"SELECT * EXCLUDE (changed) FROM ({merges_sql.FACTOR_UPDATE}) WHERE changed"
)

SNOUT_COUNT_CHANGES = f"""
SELECT expansion_id, old_snouts, snout_count AS new_snouts
FROM ({merges_sql.SNOUT_COUNT_UPDATE}) WHERE changed
"""
