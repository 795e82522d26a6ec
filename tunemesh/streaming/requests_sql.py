"""DuckDB reference query for the responses to streaming recommendation requests."""

from tunemesh.plans.shared_sql import SCALED_MEANS

PUBLISH_RECOMMENDATIONS = rf"""
WITH {SCALED_MEANS},
asked AS (
    SELECT *, regexp_replace(string_split(argument, '/')[-1], '\.[^.]*$', '') || '.mp3' AS name
    FROM app_requests WHERE route = 'recommendation' AND argument IS NOT NULL
),
seeds AS (
    SELECT request_id, user_id, requested_at, coalesce(file, (SELECT min(file) FROM scaled)) AS query_file,
           file IS NULL AS is_fallback
    FROM asked LEFT JOIN scaled ON file = name
),
candidates AS (
    SELECT s.*, p.file, round(abs(q.scaled - p.scaled), 9) AS distance
    FROM seeds s JOIN scaled q ON q.file = s.query_file, scaled p
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, file) AS rank, user_id, query_file,
       is_fallback, file, distance
FROM candidates c
WHERE NOT EXISTS (
    FROM plays p WHERE p.user_id = c.user_id AND printf('%06d.mp3', track_id) = c.file AND received_at < requested_at
)
QUALIFY rank <= 5
"""
