"""DuckDB SQL reference implementation of ``checks``."""

from tagtally.functions.formulas_sql import ENTRY_DATE
from tagtally.plans.stages_sql import ADJUSTED_POOLS, RECOUNTED_PAIRS

POOLED_CONSISTENCY_ERRORS = """
SELECT id AS expansion_id, run_year, fishery_id, species_id, pooled_expansion_id,
       CASE WHEN pooled_data_indicator AND pooled_expansion_id IS NULL THEN 'flag_without_pool'
            WHEN NOT pooled_data_indicator AND pooled_expansion_id IS NOT NULL
            THEN 'pool_without_flag' END AS reason
FROM expansion WHERE reason IS NOT NULL
"""

POOLED_MISSING_IDS = """
SELECT run_year, fishery_id, species_id, pooled_expansion_id, count(*) AS strata
FROM expansion
WHERE pooled_data_indicator AND pooled_expansion_id IS NOT NULL
  AND pooled_expansion_id NOT IN (SELECT id FROM pooled_expansion)
GROUP BY ALL
"""

POOLS_MISSING_RESULTS = f"""
SELECT pooled_expansion_id, id AS expansion_id,
       (SELECT count(*) FROM pooled_adjustment a
        WHERE a.pooled_expansion_id = e.pooled_expansion_id) AS stored_adjustments
FROM expansion e
WHERE pooled_expansion_id IN {ADJUSTED_POOLS}
  AND id NOT IN (SELECT r.expansion_id FROM expansion_result r)
"""

FACTOR_INPUT_ERRORS = """
WITH pooled AS (
    SELECT e.id, awareness_qty, pooled_catch_count, pooled_tag_checked_count
    FROM expansion e JOIN pooled_expansion p ON p.id = e.pooled_expansion_id
    WHERE category_code = 1 AND pooled_data_indicator
)
SELECT id AS expansion_id, 'no_catch_or_sample' AS reason FROM pooled
WHERE pooled_catch_count IS NULL OR pooled_catch_count <= 0 OR pooled_tag_checked_count <= 0
UNION ALL SELECT id, 'awareness_with_pool' FROM pooled WHERE awareness_qty IS NOT NULL
UNION ALL SELECT id, 'pool_without_flag' FROM expansion
WHERE category_code = 1 AND NOT pooled_data_indicator AND catch_count > 0
  AND tag_checked_count > 0 AND pooled_expansion_id IS NOT NULL
"""

ADJUSTMENT_ERRORS = """
SELECT *, CASE WHEN result_type_code NOT IN (3, 4, 8) THEN 'other_type'
               WHEN adjustment_qty IS NULL THEN 'no_value' WHEN adjustment_qty < 1 THEN 'below_one'
               WHEN adjustment_qty = 1 THEN 'equal_one' END AS reason
FROM (
    SELECT 'stratum' AS level, id AS adjustment_id, expansion_id AS unit_id, result_type_code,
           adjustment_qty
    FROM expansion_adjustment
    UNION ALL
    SELECT 'pool', id, pooled_expansion_id, result_type_code, adjustment_qty FROM pooled_adjustment)
WHERE reason IS NOT NULL
"""

REPEATED_KEY_ERRORS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {parent_key} AS parent_id, {code_column}::BIGINT AS code,
           count(*) AS row_count
    FROM {table} GROUP BY ALL HAVING count(*) > 1"""
    for table, parent_key, code_column in (
        ("expansion_result", "expansion_id", "result_type_code"),
        ("expansion_adjustment", "expansion_id", "result_type_code"),
        ("pooled_adjustment", "pooled_expansion_id", "result_type_code"),
        ("checked_tag", "expansion_id", "detected_code"),
        ("checked_mark", "checked_tag_id", "adipose_clip_status_code"),
    )
)

ORPHAN_ERRORS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{foreign_key}' AS column_name, c.{foreign_key} AS missing_id,
           count(*) AS row_count
    FROM {table} c ANTI JOIN {parent_table} p ON p.id = c.{foreign_key}
    WHERE c.{foreign_key} IS NOT NULL GROUP BY ALL"""
    for table, foreign_key, parent_table in (
        ("recovery_fish", "expansion_id", "expansion"),
        ("expansion_result", "expansion_id", "expansion"),
        ("checked_tag", "expansion_id", "expansion"),
        ("expansion_adjustment", "expansion_id", "expansion"),
        ("expansion", "pooled_expansion_id", "pooled_expansion"),
        ("pooled_adjustment", "pooled_expansion_id", "pooled_expansion"),
        ("checked_mark", "checked_tag_id", "checked_tag"),
        ("recovery_fish", "external_mark_id", "mark_lut"),
        ("expansion", "fishery_id", "fishery_lut"),
        ("expansion", "species_id", "species_lut"),
    )
)

COUNT_RECONCILIATION = """
SELECT *, greatest(fish_rows, snout_count, result_total, mark_total)
          - least(fish_rows, snout_count, result_total, mark_total) AS spread
FROM (
    SELECT id AS expansion_id, run_year,
           (SELECT count(*) FROM recovery_fish f WHERE f.expansion_id = e.id) AS fish_rows,
           coalesce(snout_count, 0) AS snout_count,
           (SELECT coalesce(sum(recovery_count), 0)::BIGINT FROM expansion_result r
            WHERE r.expansion_id = e.id) AS result_total,
           (SELECT coalesce(sum(fish_count), 0)::BIGINT
            FROM checked_mark m JOIN checked_tag t ON t.id = m.checked_tag_id
            WHERE t.expansion_id = e.id AND detected_code = 1) AS mark_total
    FROM expansion e)
WHERE spread > 0
"""

STALE_SCOPES = f"""
SELECT run_year, fishery_id, species_id, count(*) AS strata,
       count(*) FILTER (gap > 0) AS stale_strata, sum(gap)::BIGINT AS total_gap,
       max((SELECT max(create_datetime) FROM recovery_fish f WHERE f.expansion_id = e.id))
           AS last_entry
FROM (
    SELECT id, run_year, fishery_id, species_id, sum(abs(new_count - old_count)) AS gap
    FROM {RECOUNTED_PAIRS} GROUP BY ALL) e
GROUP BY run_year, fishery_id, species_id HAVING stale_strata > 0
"""

_VALUE_RULES = {
    ("expansion", "id"): {
        "negative_count": "catch_count < 0 OR tag_checked_count < 0 OR mark_checked_count < 0",
        "sample_above_catch": "catch_count BETWEEN 0 AND tag_checked_count - 1",
        "snouts_above_sample": "category_code = 1 AND snout_count > tag_checked_count",
        "awareness_out_of_range": "awareness_qty < 0 OR awareness_qty > 1",
        "untidy_place": "regexp_matches(expansion_location_code, '^ | $|[a-z]')",
    },
    ("recovery_fish", "recovery_id::VARCHAR"): {
        "length_out_of_range": "fork_length_cm <= 0 OR fork_length_cm > 200",
        "recovered_after_entry": f"recovery_date > {ENTRY_DATE}",
        "decoded_without_code": "result_type_code = 1 AND (tag_code IS NULL OR tag_code = '')",
        "untidy_tag_code": "regexp_matches(tag_code, '^ | $|[a-z]')",
    },
}

VALUE_ERRORS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS row_id, '{reason}' AS reason FROM {table}"
    f" WHERE {condition}"
    for (table, key), rules in _VALUE_RULES.items()
    for reason, condition in rules.items()
)
