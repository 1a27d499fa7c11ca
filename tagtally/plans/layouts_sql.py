"""DuckDB SQL reference queries for ``layouts``, assuming eight shuffle partitions."""

BUCKET_BY_STRATUM = """
WITH stored AS (
    SELECT 'expansion_result' AS table_name, expansion_id FROM expansion_result
    UNION ALL SELECT 'checked_tag', expansion_id FROM checked_tag
    UNION ALL SELECT 'expansion_adjustment', expansion_id FROM expansion_adjustment
    UNION ALL SELECT 'checked_mark', expansion_id
              FROM checked_mark LEFT JOIN checked_tag t ON t.id = checked_tag_id
), flagged AS (
    SELECT table_name, count(*) OVER (PARTITION BY expansion_id)
                       > greatest(count(*) OVER () // 16, 10000) AS hot
    FROM stored
    UNION ALL SELECT 'expansion', false FROM expansion
    UNION ALL SELECT unnest(['expansion', 'expansion_result', 'checked_tag', 'checked_mark',
                             'expansion_adjustment']), NULL
)
SELECT table_name, count(hot) AS row_count, count(*) FILTER (hot) AS hot_rows
FROM flagged GROUP BY table_name
"""
