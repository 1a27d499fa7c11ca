"""DuckDB SQL reference queries for the exact results of ``estimates``."""

from tagtally.functions.formulas_sql import (
    ADJUSTMENTS,
    ENTRY_DATE,
    sum_by_type,
    factor,
    nullify_overflow,
)

DECODED_FISH = """(
    SELECT e.*, tag_code, create_datetime, expansion_factor_qty AS factor
    FROM recovery_fish f JOIN expansion e ON e.id = f.expansion_id WHERE result_type_code = 1)"""

FACTOR_REBUILD = nullify_overflow(f"""
WITH strata AS (
    SELECT *, CASE WHEN pooled_data_indicator THEN 'pool ' || pooled_expansion_id
                   WHEN NOT pooled_data_indicator THEN 'stratum ' || id END AS unit
    FROM expansion
), sizes AS (
    SELECT unit, sum(catch_count)::BIGINT AS caught, sum(tag_checked_count)::BIGINT AS checked
    FROM strata GROUP BY unit
), adjusted AS (
    SELECT unit, {ADJUSTMENTS} FROM (
        SELECT unit, {sum_by_type("1")}
        FROM strata e LEFT JOIN recovery_fish f ON f.expansion_id = e.id GROUP BY unit)
)
SELECT id AS expansion_id, caught AS catch, checked AS sample, adj8, adj3, adj4,
       {factor("caught", "checked")} AS factor
FROM strata JOIN sizes USING (unit) JOIN adjusted USING (unit)
WHERE category_code = 1 AND caught > 0 AND checked > 0
""")

EXPANDED_TAG_ESTIMATES = f"""
SELECT run_year, fishery_id, species_id, tag_code, count(*) AS observed,
       count(*) - count(factor) AS unexpanded, coalesce(sum(factor), 0)::DECIMAL(20, 2) AS estimated
FROM {DECODED_FISH} GROUP BY ALL
"""

TAG_FISHERY_DISTRIBUTION = f"""
SELECT tag_code, fishery_id, count(*) AS observed, sum(factor)::DECIMAL(20, 2) AS estimated,
       min(run_year) AS first_year, max(run_year) AS last_year,
       sum(factor)::DOUBLE / (sum(sum(factor)) OVER (PARTITION BY tag_code))::DOUBLE AS share
FROM {DECODED_FISH} WHERE tag_code <> '' AND factor > 0 GROUP BY tag_code, fishery_id
"""

TOP_TAG_CONTRIBUTIONS = f"""
SELECT run_year, fishery_id,
       (row_number() OVER (PARTITION BY run_year, fishery_id ORDER BY sum(factor) DESC, tag_code)
       )::INT AS tag_rank,
       tag_code, count(*) AS observed, sum(factor)::DECIMAL(20, 2) AS estimated
FROM {DECODED_FISH} WHERE tag_code <> '' AND factor > 0
GROUP BY run_year, fishery_id, tag_code QUALIFY tag_rank <= 10
"""

POOLING_EFFECT = """
SELECT pooled_expansion_id, count(*) AS members, count(*) FILTER (c <= 0 OR s <= 0) AS unexpandable,
       sum(d)::BIGINT AS decoded, sum(d)::DOUBLE * sum(c) / sum(s) AS pooled_estimate,
       coalesce(sum(d::DOUBLE * c / s) FILTER (c > 0 AND s > 0), 0) AS separate_estimate
FROM (
    SELECT pooled_expansion_id, coalesce(catch_count, 0) AS c, coalesce(tag_checked_count, 0) AS s,
           (SELECT count(*) FROM recovery_fish f
            WHERE f.expansion_id = e.id AND result_type_code = 1) AS d
    FROM expansion e WHERE pooled_data_indicator AND pooled_expansion_id IS NOT NULL)
GROUP BY pooled_expansion_id HAVING sum(c) > 0 AND sum(s) > 0
"""

LATE_ENTRY_REVISIONS = f"""
SELECT run_year, fishery_id, species_id, count(*) AS observed,
       sum(if(year({ENTRY_DATE}) <= run_year, factor, 0))::DECIMAL(20, 2) AS estimated_year_end,
       sum(if(year({ENTRY_DATE}) <= run_year + 1, factor, 0))::DECIMAL(20, 2)
           AS estimated_next_year,
       sum(factor)::DECIMAL(20, 2) AS estimated_final
FROM {DECODED_FISH} WHERE factor > 0 GROUP BY run_year, fishery_id, species_id
"""

DOUBLE_ENTRY_EFFECT = """
SELECT run_year, fishery_id, species_id, count(*) AS superseded_entries,
       count(*) FILTER (result_type_code = 1) AS superseded_decoded,
       coalesce(sum(expansion_factor_qty) FILTER (result_type_code = 1), 0)::DECIMAL(20, 2)
           AS overestimate
FROM (
    FROM recovery_fish QUALIFY row_number() OVER (
        PARTITION BY recovery_id
        ORDER BY create_datetime DESC, result_type_code DESC NULLS LAST,
                 expansion_id DESC NULLS LAST) > 1
) f JOIN expansion e ON e.id = f.expansion_id
GROUP BY ALL
"""

TAG_ESTIMATE_PRECISION = f"""
SELECT run_year, tag_code, sum(m)::BIGINT AS observed, sum(m * factor)::DECIMAL(20, 2) AS estimated,
       sqrt(sum((m * f) ** 2 * (g_sample + g_catch - g_sample * g_catch))) AS std_error,
       std_error / estimated::DOUBLE AS relative_error
FROM (
    SELECT run_year, tag_code, factor, count(*) AS m, factor::DOUBLE AS f,
           greatest(1 - 1 / f, 0) / m AS g_sample,
           coalesce(catch_coefficient_of_variation_qty, 0)::DOUBLE ** 2 AS g_catch
    FROM {DECODED_FISH} WHERE tag_code <> '' AND factor > 0
    GROUP BY id, run_year, tag_code, factor, catch_coefficient_of_variation_qty)
GROUP BY run_year, tag_code
"""

COHORT_RECONSTRUCTION = f"""
WITH returns AS (
    SELECT tag_code, run_year, sum(if(escaped, 0, factor))::DECIMAL(20, 2) AS harvest,
           sum(if(escaped, factor, 0))::DECIMAL(20, 2) AS escapement
    FROM (SELECT f.*, l.code IN ('61', '62', '63', '64', '71', '72', '73', '74') AS escaped
          FROM {DECODED_FISH} f LEFT JOIN fishery_lut l ON l.id = fishery_id)
    WHERE tag_code <> '' AND factor > 0 GROUP BY ALL
)
SELECT *, harvest + escapement + remaining AS cohort, harvest / cohort AS exploitation_rate,
       escapement / nullif(escapement + remaining, 0) AS maturation_rate
FROM (
    SELECT *, (
        SELECT coalesce(sum((l.harvest + l.escapement) / pow(0.8, l.run_year - r.run_year)), 0)
        FROM returns l WHERE l.tag_code = r.tag_code AND l.run_year > r.run_year) AS remaining
    FROM returns r)
"""
