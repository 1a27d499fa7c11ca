"""DuckDB SQL reference queries for ``exports``."""

from tagtally.functions.formulas_sql import sum_by_type

CATCH_SAMPLE_EXPORT = f"""
SELECT e.id AS expansion_id, run_year, f.code AS fishery_code, s.code AS species_code,
       time_period_number, expansion_location_code, category_code, catch_count, tag_checked_count,
       {sum_by_type("recovery_count")}, expansion_factor_qty
FROM expansion e JOIN fishery_lut f ON f.id = fishery_id JOIN species_lut s ON s.id = species_id
LEFT JOIN expansion_result r ON r.expansion_id = e.id
GROUP BY ALL
"""

RECOVERY_EXPORT = """
SELECT recovery_id, expansion_id, run_year, f.code AS fishery_code, s.code AS species_code,
       tag_code, m.code AS mark_code, recovery_date, expansion_factor_qty AS estimated_number
FROM recovery_fish JOIN expansion e ON e.id = expansion_id
LEFT JOIN fishery_lut f ON f.id = fishery_id LEFT JOIN species_lut s ON s.id = species_id
LEFT JOIN mark_lut m ON m.id = external_mark_id
WHERE result_type_code = 1
"""
