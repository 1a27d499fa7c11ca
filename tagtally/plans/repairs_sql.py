"""DuckDB SQL that reproduces the results of ``repairs`` exactly."""


def _flag_duplicates_sql(source_sql: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(reason, if(row_number() OVER (
        PARTITION BY table_name, parent_id, code, reason
        ORDER BY value DESC NULLS LAST, row_id) > 1, 'repeated', NULL)) AS reason)
    FROM ({source_sql}) AS given(table_name, row_id, parent_id, code, value, reason)"""


def _adjustments(table: str, foreign_key: str, parent_table: str) -> str:
    return f"""
    SELECT '{table}', id, {foreign_key}, result_type_code, adjustment_qty, CASE
        WHEN {foreign_key} NOT IN (SELECT id FROM {parent_table}) THEN 'orphan'
        WHEN result_type_code NOT IN (3, 4, 8) OR coalesce(adjustment_qty, 0) <= 1 THEN 'unusable'
    END FROM {table}"""


_ORPHAN_REASON = "if(expansion_id NOT IN (SELECT id FROM expansion), 'orphan', NULL)"

_TAG_ROWS = f"""
    SELECT 'checked_tag', id, expansion_id, detected_code, NULL, {_ORPHAN_REASON} FROM checked_tag"""

_OTHER_TABLE_ROWS = f"""
    SELECT 'expansion_result', NULL, expansion_id, result_type_code, recovery_count, {_ORPHAN_REASON}
    FROM expansion_result
    UNION ALL
    SELECT 'checked_mark', id, checked_tag_id, adipose_clip_status_code, fish_count,
           CASE WHEN row_id IS NULL THEN 'orphan' WHEN reason IS NOT NULL THEN 'with_tag' END
    FROM checked_mark LEFT JOIN tags ON row_id = checked_tag_id
    UNION ALL {_adjustments("expansion_adjustment", "expansion_id", "expansion")}
    UNION ALL {_adjustments("pooled_adjustment", "pooled_expansion_id", "pooled_expansion")}"""

STORED_TABLE_REPAIR = f"""
WITH tags AS ({_flag_duplicates_sql(_TAG_ROWS)})
SELECT * REPLACE (code::BIGINT AS code, value::DECIMAL(22, 3) AS value)
FROM (FROM tags UNION ALL {_flag_duplicates_sql(_OTHER_TABLE_ROWS)}) WHERE reason IS NOT NULL
"""
