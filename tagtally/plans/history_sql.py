"""DuckDB SQL reference queries for ``history``."""

CHECKED_MARK_AS_OF = """
WITH images AS (
    SELECT checked_mark_id, checked_tag_id, adipose_clip_status_code, fish_count, create_datetime,
           create_history_datetime AS valid_until
    FROM checked_mark_history
    UNION ALL
    SELECT id, checked_tag_id, adipose_clip_status_code, fish_count, create_datetime, NULL
    FROM checked_mark
), chosen AS (
    FROM (SELECT *, make_timestamptz(unnest([2015, 2019, 2022]), 1, 1, 0, 0, 0, 'UTC') AS as_of
          FROM images)
    WHERE valid_until IS NULL OR valid_until > as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, checked_mark_id
        ORDER BY valid_until NULLS LAST, fish_count DESC NULLS LAST,
                 adipose_clip_status_code DESC NULLS LAST, checked_tag_id DESC NULLS LAST,
                 create_datetime DESC NULLS LAST) = 1
)
SELECT as_of, checked_mark_id, checked_tag_id, expansion_id, adipose_clip_status_code, fish_count,
       valid_until
FROM chosen LEFT JOIN checked_tag t ON t.id = checked_tag_id
WHERE create_datetime IS NULL OR create_datetime <= as_of
"""
