"""DuckDB reference queries for the scaled-mean recommendation jobs."""

from tunemesh.plans.shared_sql import ALL_MEAN_NEIGHBORS, LISTING, SCALED_MEANS

_ANSWERS = rf"""{SCALED_MEANS}, {ALL_MEAN_NEIGHBORS}, {LISTING},
asked AS (
    SELECT request_id, regexp_replace(string_split(argument, '/')[-1], '\.[^.]*$', '') || '.mp3' AS name
    FROM app_requests WHERE route = 'recommendation' AND argument IS NOT NULL
),
seeds AS (
    SELECT request_id, coalesce(file, (SELECT min(file) FROM scaled)) AS query_file, file IS NULL AS is_fallback
    FROM asked LEFT JOIN scaled ON file = name
),
paths AS (SELECT file_name AS file, min(relative_path) AS relative_path FROM listing GROUP BY ALL),
answers AS (
    SELECT request_id, rank, query_file, is_fallback, file, relative_path, distance
    FROM seeds JOIN mean_neighbors USING (query_file) JOIN paths USING (file)
)"""

BUILD_KNN_INDEX = (
    f"WITH {SCALED_MEANS} SELECT file, doc_id, mean, scaled, lo, hi FROM scaled"
)

RECOMMEND_TRACKS = f"WITH {_ANSWERS} SELECT * FROM answers"

KNN_ALL_TRACKS = (
    f"WITH {SCALED_MEANS}, {ALL_MEAN_NEIGHBORS} SELECT * FROM mean_neighbors"
)

RECOMMENDATION_EXPOSURE = f"""
WITH {_ANSWERS},
offered AS (FROM answers WHERE file <> query_file)
SELECT file, count(rank) AS offers, count(*) FILTER (is_fallback) AS fallback_offers,
       count(DISTINCT query_file) AS sources, min(rank) AS best_rank,
       count(rank) / greatest((SELECT count(*) FROM offered), 1) AS share
FROM scaled LEFT JOIN offered USING (file) GROUP BY file
"""
