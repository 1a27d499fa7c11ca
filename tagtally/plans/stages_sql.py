"""DuckDB SQL equivalents of the ``stages`` plans."""

from tagtally.functions.formulas_sql import (
    ADJUSTMENTS,
    CLASSIFIED_FISH,
    CLIP_STATUS_COUNTS,
    RESULT_TYPES,
    sum_by_type,
    factor,
    max_adjustment_columns_sql,
    nullify_overflow,
)

# One row per stratum and counted result type, with its recount and maximum stored count.
RECOUNTED_PAIRS = f"""(
    SELECT e.*,
           (SELECT count(*) FROM recovery_fish f
            WHERE f.expansion_id = e.id AND f.result_type_code = e.code) AS new_count,
           (SELECT coalesce(max(recovery_count), 0) FROM expansion_result r
            WHERE r.expansion_id = e.id AND r.result_type_code = e.code) AS old_count
    FROM (SELECT *, unnest({list(RESULT_TYPES)})::BIGINT AS code FROM expansion) e)"""

ADJUSTED_POOLS = (
    "(SELECT pooled_expansion_id FROM expansion WHERE category_code IN (1, 2))"
)


def pool_adjustments_sql(results_table: str) -> str:
    return nullify_overflow(f"""
    SELECT *, {ADJUSTMENTS} FROM (
        SELECT pooled_expansion_id, {sum_by_type("recovery_count")}
        FROM expansion e JOIN {results_table} r ON r.expansion_id = e.id
        WHERE pooled_expansion_id IN {ADJUSTED_POOLS} GROUP BY ALL)""")


def stratum_adjustments_sql(results_table: str) -> str:
    return nullify_overflow(f"""
    SELECT *, {ADJUSTMENTS} FROM (
        SELECT expansion_id, {sum_by_type("recovery_count")}
        FROM expansion e JOIN {results_table} r ON r.expansion_id = e.id
        WHERE category_code IN (1, 2) AND pooled_expansion_id IS NULL GROUP BY ALL)""")


def factor_inputs_sql(
    pools_table: str, pool_adj_table: str, stratum_adj_table: str
) -> str:
    return f"""
    SELECT e.id AS expansion_id, 'pool' AS source, pooled_catch_count AS catch_count,
           pooled_tag_checked_count AS tag_checked_count,
           coalesce(awareness_qty, 0)::DECIMAL(4, 3) AS awareness_qty,
           {max_adjustment_columns_sql(pool_adj_table, "pooled_expansion_id", "p.id", null_as="1")}
    FROM expansion e JOIN {pools_table} p ON p.id = e.pooled_expansion_id
    WHERE category_code = 1 AND pooled_data_indicator
    UNION ALL
    SELECT e.id, 'stratum', catch_count, tag_checked_count,
           coalesce(awareness_qty, 0)::DECIMAL(4, 3),
           {max_adjustment_columns_sql(stratum_adj_table, "expansion_id", "e.id", null_as="1")}
    FROM expansion e
    WHERE category_code = 1 AND NOT pooled_data_indicator
      AND catch_count > 0 AND tag_checked_count > 0"""


STRATUM_SCOPE = """
SELECT e.* FROM expansion e
JOIN fishery_lut f ON f.id = fishery_id JOIN species_lut s ON s.id = species_id
WHERE run_year = 2018 AND f.code = '45' AND s.code = '1'
"""

CANDIDATE_STRATA = """
SELECT e.id AS expansion_id, run_year, f.code AS fishery_code, s.code AS species_code,
       category_code, pooled_expansion_id, catch_count, tag_checked_count,
       if(pooled_expansion_id IS NULL, 'stratum', 'pool') AS adjustment_level,
       category_code = 1 AS factor_candidate
FROM expansion e JOIN fishery_lut f ON f.id = fishery_id JOIN species_lut s ON s.id = species_id
WHERE category_code IN (1, 2)
"""

COMPARE_SNAPSHOT = f"""
SELECT id AS expansion_id, run_year, fishery_id, species_id, category_code, catch_count,
       tag_checked_count, mark_checked_count, snout_count, awareness_qty, expansion_factor_qty,
       {max_adjustment_columns_sql("expansion_adjustment", "expansion_id", "e.id")}
FROM expansion e
"""

RESULT_GRID = """
SELECT e.id AS expansion_id, category_code, code AS result_type_code,
       (SELECT coalesce(max(recovery_count), 0) FROM expansion_result r
        WHERE r.expansion_id = e.id AND r.result_type_code = e.code) AS old_count
FROM (SELECT *, unnest((SELECT list(code) FROM result_type_lut)) AS code FROM expansion) e
"""

RECOVERY_COUNTS = f"""
SELECT expansion_id, result_type_code, count(*) AS fish_count,
       coalesce(result_type_code IN {RESULT_TYPES}, false) AS counted
FROM recovery_fish WHERE expansion_id IN (SELECT id FROM expansion) GROUP BY ALL
"""

RECOVERY_COUNTS_WIDE = f"""
SELECT e.id AS expansion_id, {sum_by_type("1", prefix="st")}
FROM expansion e LEFT JOIN recovery_fish f ON f.expansion_id = e.id GROUP BY e.id
"""

SNOUT_COUNT_DIFF = f"""
SELECT id AS expansion_id, category_code, code AS result_type_code, old_count, new_count
FROM {RECOUNTED_PAIRS} WHERE old_count <> new_count
"""

MARK_CODE_COUNTS = """
SELECT e.id AS expansion_id, m.code AS mark_code, count(m.id) AS fish_count
FROM expansion e
LEFT JOIN (recovery_fish f JOIN mark_lut m ON m.id = f.external_mark_id) ON f.expansion_id = e.id
GROUP BY e.id, m.code
"""

MARK_CLASS_COUNTS = f"""
SELECT e.id AS expansion_id, {CLIP_STATUS_COUNTS}, count(status) AS total
FROM expansion e LEFT JOIN {CLASSIFIED_FISH} f ON f.expansion_id = e.id GROUP BY e.id
"""

POOLED_ROWS = """
SELECT pooled_expansion_id, e.id AS expansion_id, run_year, fishery_id, species_id,
       pooled_data_indicator, time_period_number, catch_count, tag_checked_count,
       p.id IS NOT NULL AS pool_stored
FROM expansion e LEFT JOIN pooled_expansion p ON p.id = e.pooled_expansion_id
WHERE pooled_data_indicator OR pooled_expansion_id IS NOT NULL
"""

POOLED_ROLLUP = """
SELECT pooled_expansion_id, count(*) AS members,
       min(time_period_number) AS period_begin_number, max(time_period_number) AS period_end_number,
       sum(catch_count)::BIGINT AS pooled_catch_count,
       sum(tag_checked_count)::BIGINT AS pooled_tag_checked_count,
       count(DISTINCT (run_year, fishery_id, species_id)) AS scopes
FROM expansion WHERE pooled_data_indicator AND pooled_expansion_id IS NOT NULL GROUP BY ALL
"""

POOL_STAGE_STATUS = """
SELECT run_year, fishery_id, species_id,
       count(*) FILTER (pooled_data_indicator OR pooled_expansion_id IS NOT NULL) AS pooled_strata,
       count(*) FILTER ((pooled_data_indicator AND pooled_expansion_id IS NULL)
           OR (NOT pooled_data_indicator AND pooled_expansion_id IS NOT NULL))
           AS inconsistent_strata,
       count(DISTINCT pooled_expansion_id) FILTER (pooled_data_indicator AND p.id IS NULL)
           AS missing_pools,
       CASE WHEN pooled_strata = 0 THEN 'no_pools' WHEN inconsistent_strata > 0 THEN 'inconsistent'
            WHEN missing_pools > 0 THEN 'missing_pool' ELSE 'ready' END AS status
FROM expansion e LEFT JOIN pooled_expansion p ON p.id = e.pooled_expansion_id
GROUP BY run_year, fishery_id, species_id
"""

POOLED_TAG_ADJUSTMENTS = pool_adjustments_sql("expansion_result")

STRATUM_TAG_ADJUSTMENTS = stratum_adjustments_sql("expansion_result")

ADJUSTMENT_COMPARE = f"""
WITH units AS (
    SELECT DISTINCT if(pooled_expansion_id IS NULL, 'stratum', 'pool') AS level,
           coalesce(pooled_expansion_id, id) AS unit_id,
           unnest([3, 4, 8])::BIGINT AS result_type_code
    FROM expansion WHERE category_code IN (1, 2)
), derived AS (
    SELECT 'pool' AS level, pooled_expansion_id AS unit_id, adj8, adj3, adj4
    FROM ({POOLED_TAG_ADJUSTMENTS})
    UNION ALL SELECT 'stratum', expansion_id, adj8, adj3, adj4 FROM ({STRATUM_TAG_ADJUSTMENTS})
), stored AS (
    SELECT 'pool' AS level, pooled_expansion_id AS unit_id, id, result_type_code, adjustment_qty
    FROM pooled_adjustment
    UNION ALL
    SELECT 'stratum', expansion_id, id, result_type_code, adjustment_qty FROM expansion_adjustment
)
SELECT level, unit_id, result_type_code,
       max(CASE result_type_code WHEN 8 THEN adj8 WHEN 3 THEN adj3 ELSE adj4 END) AS new_qty,
       max(adjustment_qty) AS stored_qty, count(stored.id) AS stored_rows,
       new_qty IS DISTINCT FROM stored_qty OR (count(derived.unit_id) > 0 AND new_qty IS NULL)
           AS differs
FROM units
LEFT JOIN derived USING (level, unit_id) LEFT JOIN stored USING (level, unit_id, result_type_code)
GROUP BY level, unit_id, result_type_code HAVING count(derived.unit_id) > 0 OR stored_rows > 0
"""

FACTOR_INPUTS = factor_inputs_sql(
    "pooled_expansion", "pooled_adjustment", "expansion_adjustment"
)

EXPANSION_FACTOR = f"""
SELECT *, 100::DOUBLE * adj8 * adj3 * adj4 * catch_count
       / nullif(tag_checked_count + (catch_count - tag_checked_count) * awareness_qty, 0)
       / 100 AS uncapped_factor,
       {factor("catch_count", "tag_checked_count")} AS factor,
       coalesce(factor = 9999, false) AS capped
FROM ({FACTOR_INPUTS})
"""
