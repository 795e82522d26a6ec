"""DuckDB SQL equivalents of the vector streaming jobs, computing their final results over the entire topic."""

from tunemesh.plans.shared_sql import SCALED_MEANS, mean_neighbors
from tunemesh.streaming.consumers_sql import FEATURE_MESSAGES

_LATEST = f"""{FEATURE_MESSAGES},
latest AS (
    SELECT file, count(*) AS messages, max_by(feature, (appended_at, msg_partition, msg_offset)) AS feature,
           max(appended_at) AS updated_at
    FROM vectors GROUP BY file
)"""

STREAM_KNN = f"""
WITH {FEATURE_MESSAGES},
buffer AS (
    SELECT *, row_number() OVER (ORDER BY appended_at, msg_partition, msg_offset) AS place FROM vectors
    QUALIFY place <= 100
),
ranked AS (
    SELECT row_number() OVER (ORDER BY round(abs(b.feature - q.feature), 9), b.file, b.place) AS rank,
           q.file AS query_file, b.file, round(abs(b.feature - q.feature), 9) AS distance
    FROM buffer b, buffer q WHERE q.place = 1 QUALIFY rank <= 5
)
SELECT *, printf('%d: %s with distance %.9f', rank, file, distance) AS line FROM ranked
"""

STREAM_NEIGHBORS = f"""
WITH {FEATURE_MESSAGES}, {SCALED_MEANS},
queries AS (
    SELECT msg_partition, msg_offset, file AS name, msg_partition || ':' || msg_offset AS query_file,
           round(if(lo = hi, 0.5, (feature - lo) / (hi - lo)), 9) AS scaled
    FROM vectors, (SELECT DISTINCT lo, hi FROM scaled)
), {mean_neighbors("answers", "queries")}
SELECT msg_partition, msg_offset, rank, name AS query_file, scaled AS query_scaled, file, distance
FROM queries JOIN answers USING (query_file)
"""

STREAM_INDEX_UPSERT = f"""
WITH {_LATEST},
bounds AS (SELECT min(feature) AS lo, max(feature) AS hi FROM latest)
SELECT latest.*, round(if(lo = hi, 0.5, (feature - lo) / (hi - lo)), 9) AS scaled FROM latest, bounds
"""

NEIGHBOR_TABLE_REFRESH = f"""
WITH {_LATEST}, {SCALED_MEANS},
first_values AS (SELECT file, file AS query_file, round(mean, 9) AS scaled FROM means),
last_values AS (
    SELECT file, file AS query_file, round(coalesce(feature, mean), 9) AS scaled
    FROM means FULL JOIN latest USING (file)
), {mean_neighbors("first_table", "first_values", "first_values")},
{mean_neighbors("last_table", "last_values", "last_values")}
SELECT l.*, l.file IS DISTINCT FROM f.file AS is_changed
FROM last_table l LEFT JOIN first_table f USING (query_file, rank)
"""
