"""DuckDB SQL equivalents of the ``sport`` plans, using direct self-joins on strata."""

from tagtally.functions.formulas_sql import (
    ADJUSTMENTS,
    RESULT_TYPES,
    sum_by_type,
    factor,
    max_adjustment_columns_sql,
    nullify_overflow,
)
from tagtally.plans.merges_sql import stratum_adjustment_sync_sql

_SPORT_CTES = f"""
WITH sport AS (
    SELECT e.*, nullif(upper(trim(expansion_location_code, ' ')), '') AS place,
           category_code = 1 AND pooled_expansion_id IS NULL AND NOT pooled_data_indicator
               AND catch_count > 0 AND tag_checked_count > 0 AS alone,
           {sum_by_type("recovery_count")}
    FROM expansion e LEFT JOIN expansion_result r ON r.expansion_id = e.id
    WHERE category_code IN (1, 2)
      AND fishery_id IN (SELECT id FROM fishery_lut WHERE code IN ('42', '44', '45', '47', '49'))
    GROUP BY ALL
)"""

_SAME_FISHERY = "o.fishery_id = s.fishery_id AND o.species_id = s.species_id"
_SAME_SCOPE = f"{_SAME_FISHERY} AND o.run_year = s.run_year"
_COMPANION_JOIN_CONDITION = f"""{_SAME_SCOPE} AND o.place = s.place AND o.category_code <> s.category_code
    AND o.time_period_number = s.time_period_number
    AND o.time_period_type_code = s.time_period_type_code"""


def _evidence_sql(basis: str, match_condition: str) -> str:
    return f"""(
        SELECT struct_pack(basis := '{basis}', handed_in := sum(o.handed_in),
                           expected := sum(o.expected))
        FROM scopes o WHERE {match_condition} HAVING sum(o.expected) >= 10)"""


AWARENESS_FACTORS = f"""
{_SPORT_CTES}, tags AS (
    SELECT *, (adj8 * 1000)::BIGINT * greatest(t1 + t3 + t4 + t7 + t9, 0) AS tagged,
           if(category_code = 2, tagged, NULL) * 0.001 AS handed_in,
           if(alone, tagged * greatest(catch_count - tag_checked_count, 0) // tag_checked_count,
              NULL) * 0.001 AS expected
    FROM (SELECT *, {ADJUSTMENTS} FROM sport WHERE pooled_expansion_id IS NULL)
), scopes AS (
    SELECT run_year, fishery_id, species_id, sum(handed_in) AS handed_in, sum(expected) AS expected
    FROM tags GROUP BY ALL HAVING count(handed_in) > 0 AND count(expected) > 0
)
SELECT id AS expansion_id, run_year, fishery_id, species_id, category_code, best.basis,
       best.handed_in::DECIMAL(24, 3) AS voluntary_tags,
       best.expected::DECIMAL(24, 3) AS expected_tags,
       (((2000 * least(voluntary_tags, expected_tags) + expected_tags) * 1000)::BIGINT
        // (2000 * expected_tags)::BIGINT * 0.001)::DECIMAL(4, 3) AS awareness_qty,
       s.awareness_qty AS stored_awareness_qty
FROM (
    SELECT *, if(EXISTS (FROM tags o WHERE {_SAME_SCOPE} AND o.category_code = 2),
        coalesce({_evidence_sql("scope", _SAME_SCOPE)}, {_evidence_sql("fishery", _SAME_FISHERY)}),
        NULL) AS best
    FROM tags s) s
"""

_COMBINED_COUNTS = ", ".join(
    f"(s.t{k} + coalesce(sum(o.t{k}), 0))::BIGINT AS t{k}" for k in RESULT_TYPES
)

COMPANION_SPORT_ADJUSTMENTS = nullify_overflow(f"""
{_SPORT_CTES}
SELECT *, {ADJUSTMENTS},
       {max_adjustment_columns_sql("expansion_adjustment", "expansion_id", "c.expansion_id", "stored_")}
FROM (
    SELECT s.id AS expansion_id, s.category_code, s.awareness_qty, count(o.id) AS companions,
           {_COMBINED_COUNTS}
    FROM sport s LEFT JOIN sport o ON {_COMPANION_JOIN_CONDITION}
    WHERE s.awareness_qty > 0 AND s.pooled_expansion_id IS NULL
    GROUP BY s.id, s.category_code, s.awareness_qty, s.t1, s.t2, s.t3, s.t4, s.t7, s.t8, s.t9) c
""")

VOLUNTARY_SPORT_FACTORS = f"""
{_SPORT_CTES}, paired AS (
    SELECT s.id, s.category_code, s.awareness_qty, s.expansion_factor_qty,
           sum(1000 * share) AS reported,
           sum(if(share > 0, 1000000 * share * o.catch_count
                             // (1000 * o.tag_checked_count + share), 0)) AS rest
    FROM sport s LEFT JOIN (
        SELECT *, if(alone AND awareness_qty > 0, (awareness_qty * 1000)::HUGEINT, 0)
                  * greatest(catch_count - tag_checked_count, 0) AS share
        FROM sport WHERE category_code = 1
         AND (pooled_data_indicator OR (catch_count > 0 AND tag_checked_count > 0))
    ) o ON {_SAME_SCOPE} AND o.category_code <> s.category_code
    WHERE s.pooled_expansion_id IS NULL AND (s.category_code = 2
       OR (coalesce(s.catch_count, 0) <= 0 AND s.pooled_data_indicator IS NOT TRUE))
    GROUP BY ALL
)
SELECT id AS expansion_id, category_code,
       CASE WHEN reported > 0 THEN 'scope' WHEN reported = 0 THEN 'covered'
            WHEN category_code = 2 AND awareness_qty > 0 THEN 'awareness' ELSE 'observed'
       END AS basis,
       expansion_factor_qty AS old_factor, adj8, adj3, adj4,
       CASE basis WHEN 'scope' THEN {factor("rest", "reported", "0")}
                  WHEN 'awareness' THEN {factor("1", "0")}
                  WHEN 'observed' THEN {factor("1", "1")} ELSE 0.00 END AS factor
FROM (
    SELECT *, {max_adjustment_columns_sql("expansion_adjustment", "expansion_id", "p.id", null_as="1")}
    FROM paired p)
"""

# CTEs shadow the main table names so that each stage reads the previous stage's output.
SPORT_RUN = f"""
WITH expansion_result AS (FROM sport_result),
estimates AS MATERIALIZED (WITH expansion AS (FROM sport_expansion) FROM ({AWARENESS_FACTORS})),
expansion AS MATERIALIZED (
    SELECT e.* REPLACE (coalesce(a.awareness_qty, e.awareness_qty) AS awareness_qty)
    FROM sport_expansion e LEFT JOIN estimates a ON a.expansion_id = e.id),
worked AS MATERIALIZED ({_SPORT_CTES} FROM sport),
shared_results AS MATERIALIZED (
    FROM sport_result WHERE expansion_id IN (SELECT id FROM worked)
    UNION ALL
    SELECT s.id, result_type_code, recovery_count
    FROM worked s JOIN worked o ON {_COMPANION_JOIN_CONDITION} JOIN sport_result r ON r.expansion_id = o.id
    WHERE s.awareness_qty > 0),
merged AS MATERIALIZED (
    WITH expansion_adjustment AS (FROM sport_adjustment)
    FROM ({stratum_adjustment_sync_sql("shared_results")})),
voluntary AS (WITH expansion_adjustment AS (FROM merged) FROM ({VOLUNTARY_SPORT_FACTORS})),
factors AS (
    SELECT id, {factor("catch_count", "tag_checked_count")} AS factor
    FROM (SELECT *, {max_adjustment_columns_sql("merged", "expansion_id", "w.id", null_as="1")}
          FROM worked w WHERE alone)
    UNION ALL SELECT expansion_id, factor FROM voluntary)
SELECT e.id AS expansion_id, category_code, awareness_qty,
       if(f.id IS NULL, expansion_factor_qty, factor) AS expansion_factor_qty,
       {max_adjustment_columns_sql("merged", "expansion_id", "e.id")}
FROM expansion e LEFT JOIN factors f ON f.id = e.id
"""
