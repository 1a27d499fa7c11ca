"""DuckDB SQL reference queries for ``loads``."""

from tagtally.plans.previews_sql import RESULT_CHANGES

RECOVERY_LOAD = """
SELECT recovery_id, expansion_id, result_type_code, run_year,
       CASE WHEN expansion_id IS NULL THEN 'no_stratum' WHEN e.id IS NULL THEN 'unknown_stratum'
            WHEN result_type_code IS NULL THEN 'no_result' WHEN t.code IS NULL THEN 'unknown_result'
            WHEN external_mark_id IS DISTINCT FROM m.id THEN 'unknown_mark' ELSE 'ok' END AS outcome
FROM recovery_fish LEFT JOIN expansion e ON e.id = expansion_id
LEFT JOIN result_type_lut t ON t.code = result_type_code
LEFT JOIN mark_lut m ON m.id = external_mark_id
"""

INCREMENTAL_RECOUNT = f"""
SELECT expansion_id, run_year, c.* EXCLUDE (expansion_id)
FROM ({RESULT_CHANGES}) c JOIN expansion e ON e.id = c.expansion_id
WHERE e.id IN (
    SELECT f.expansion_id FROM recovery_fish f
    WHERE create_datetime >= TIMESTAMPTZ '2022-01-01 00:00:00+00')
"""
