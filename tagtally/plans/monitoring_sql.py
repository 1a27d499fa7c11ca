"""DuckDB SQL reference queries for the exact results of ``monitoring``."""

from tagtally.functions.formulas_sql import RESULT_TYPES, sum_by_type

SAMPLING_COVERAGE = """
SELECT CASE WHEN run_year IS NULL THEN 'all' WHEN fishery_id IS NULL THEN 'year'
            WHEN species_id IS NULL THEN 'fishery' ELSE 'species' END AS level,
       run_year, fishery_id, species_id, count(*) AS strata,
       sum(catch_count)::BIGINT AS total_catch,
       coalesce(sum(tag_checked_count), 0)::BIGINT AS total_sample,
       coalesce(sum(catch_count) FILTER (coalesce(tag_checked_count, 0) <= 0), 0)::BIGINT
           AS unsampled_catch,
       total_sample / total_catch AS sampling_rate
FROM expansion WHERE category_code = 1 AND catch_count > 0
GROUP BY ROLLUP (run_year, fishery_id, species_id) HAVING count(*) > 0
"""

TAG_LOSS_RATES = f"""
SELECT run_year, sample_agency_code, fish, t8 / fish AS no_snout_rate,
       t3 / nullif(t1 + t3 + t4 + t7 + t9, 0) AS lost_rate,
       t4 / nullif(t1 + t4 + t7 + t9, 0) AS unreadable_rate
FROM (
    SELECT run_year, sample_agency_code, count(*) AS fish, {sum_by_type("1")}
    FROM recovery_fish f JOIN expansion e ON e.id = f.expansion_id
    WHERE result_type_code IN {RESULT_TYPES} GROUP BY ALL)
"""

MARK_RATES = """
SELECT run_year, species_id, selective_fishery_type_code, detected_code,
       coalesce(sum(fish_count) FILTER (adipose_clip_status_code = 1), 0)::BIGINT AS clipped,
       coalesce(sum(fish_count) FILTER (adipose_clip_status_code = 2), 0)::BIGINT AS not_clipped,
       coalesce(sum(fish_count), 0)::BIGINT - clipped - not_clipped AS other_status,
       clipped / nullif(clipped + not_clipped, 0) AS clip_rate
FROM checked_mark m
JOIN checked_tag t ON t.id = m.checked_tag_id JOIN expansion e ON e.id = t.expansion_id
GROUP BY run_year, species_id, selective_fishery_type_code, detected_code
"""


def _running_total_sql(column: str, years_back: int) -> str:
    return f"""(
        SELECT sum({column})::BIGINT FROM periods o
        WHERE o.run_year = p.run_year - {years_back} AND o.fishery_id = p.fishery_id
          AND o.species_id = p.species_id AND o.time_period_type_code = p.time_period_type_code
          AND o.time_period_number <= p.time_period_number)"""


SEASON_PROGRESS = f"""
WITH periods AS (
    SELECT run_year, fishery_id, species_id, time_period_type_code, time_period_number,
           coalesce(sum(catch_count), 0)::BIGINT AS period_catch,
           coalesce(sum(tag_checked_count), 0)::BIGINT AS period_sample
    FROM expansion
    WHERE category_code = 1 AND time_period_type_code IS NOT NULL AND time_period_number IS NOT NULL
    GROUP BY ALL
)
SELECT *, {_running_total_sql("period_catch", 0)} AS catch_to_date,
       {_running_total_sql("period_sample", 0)} AS sample_to_date,
       {_running_total_sql("period_catch", 1)} AS prior_catch_to_date
FROM periods p
"""

LINKED_SCOPE_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT struct_pack(run_year, fishery_id, species_id) AS scope, pooled_expansion_id
    FROM expansion
), reached AS (
    SELECT DISTINCT scope, scope AS other FROM named
    UNION
    SELECT r.scope, b.scope FROM reached r
    JOIN named a ON a.scope = r.other JOIN named b ON b.pooled_expansion_id = a.pooled_expansion_id
)
SELECT scope.*, leader.run_year AS group_year, leader.fishery_id AS group_fishery_id,
       leader.species_id AS group_species_id, group_size
FROM (SELECT scope, min(other) AS leader, count(*) AS group_size FROM reached GROUP BY scope)
"""

POOL_PROPOSALS = """
WITH RECURSIVE placed AS (
    SELECT id, coalesce(catch_count, 0) AS c, coalesce(tag_checked_count, 0) AS s,
           min(id) OVER series AS series,
           row_number() OVER (series ORDER BY time_period_number, id) AS place
    FROM expansion WHERE category_code = 1 AND time_period_number IS NOT NULL
    WINDOW series AS (PARTITION BY
        run_year, fishery_id, species_id, expansion_location_code, time_period_type_code)
), walk AS (
    SELECT *, id AS opener, NULL::VARCHAR AS earlier, c AS caught, s AS checked
    FROM placed WHERE place = 1
    UNION ALL
    SELECT p.*, if(closed, p.id, opener), if(closed, opener, earlier),
           if(closed, 0, caught) + p.c, if(closed, 0, checked) + p.s
    FROM (SELECT *, checked > 0 AND 5 * checked >= caught AS closed FROM walk) w
    JOIN placed p ON p.series = w.series AND p.place = w.place + 1
), grouped AS (
    SELECT *, if(bool_or(checked > 0 AND 5 * checked >= caught) OVER (PARTITION BY opener),
                 opener, coalesce(earlier, opener)) AS group_id
    FROM walk
)
SELECT id AS expansion_id, group_id, count(*) OVER members AS members,
       (sum(c) OVER members)::BIGINT AS total_catch, (sum(s) OVER members)::BIGINT AS total_sample,
       total_sample > 0 AND 5 * total_sample >= total_catch AS target_met
FROM grouped WINDOW members AS (PARTITION BY group_id)
"""
