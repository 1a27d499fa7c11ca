"""DuckDB reference queries for each streaming job's output once all records have arrived."""

from tagtally.functions.formulas_sql import (
    ADJUSTMENTS,
    CLASSIFIED_FISH,
    CLIP_STATUS_COUNTS,
    ENTRY_DATE,
    RESULT_TYPES,
    sum_by_type,
    factor,
    nullify_overflow,
)

STREAM_RESULT_UPSERT = f"""
WITH counted AS (
    SELECT expansion_id, result_type_code, count(*) AS recovery_count FROM recovery_fish
    WHERE result_type_code IN {RESULT_TYPES} AND expansion_id IN (SELECT id FROM expansion) GROUP BY ALL
)
SELECT *, true AS refreshed FROM counted
UNION ALL
SELECT *, false FROM expansion_result ANTI JOIN counted USING (expansion_id, result_type_code)
"""

STREAM_FACTOR_REFRESH = nullify_overflow(f"""
SELECT expansion_id, fish, {ADJUSTMENTS}, {factor("catch_count", "tag_checked_count")} AS factor
FROM (
    SELECT expansion_id, catch_count, tag_checked_count, awareness_qty, count(*) AS fish,
           {sum_by_type("1")}
    FROM recovery_fish f JOIN expansion e ON e.id = f.expansion_id
    WHERE result_type_code IN {RESULT_TYPES} AND category_code = 1 AND NOT pooled_data_indicator
      AND pooled_expansion_id IS NULL AND catch_count > 0 AND tag_checked_count > 0
    GROUP BY ALL)
""")

STREAM_MARK_CLASS_COUNTS = f"""
SELECT run_year, fishery_id, species_id, {CLIP_STATUS_COUNTS}, count(*) - count(status) AS unclassed
FROM {CLASSIFIED_FISH} f JOIN expansion e ON e.id = f.expansion_id GROUP BY ALL
"""

STREAM_WEEKLY_RECOVERIES = f"""
SELECT recovery_date - (isodow(recovery_date) - 1)::INT AS week_start, fishery_id, species_id,
       count(*) AS fish, count(*) FILTER (result_type_code = 1) AS decoded,
       count(*) FILTER ({ENTRY_DATE} - recovery_date > 90) AS late
FROM recovery_fish f JOIN expansion e ON e.id = f.expansion_id
WHERE recovery_date IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_RECOVERY = """
SELECT recovery_id, expansion_id, result_type_code, tag_code, create_datetime,
       count(*) OVER (PARTITION BY recovery_id) AS entries
FROM recovery_fish
QUALIFY row_number() OVER (
    PARTITION BY recovery_id
    ORDER BY create_datetime DESC, result_type_code DESC NULLS LAST, expansion_id DESC NULLS LAST,
             tag_code DESC NULLS LAST) = 1
"""
