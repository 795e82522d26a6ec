"""DuckDB reference queries for the LSH jobs, assuming the default seed."""

from tunemesh.plans.shared_sql import ALL_MEAN_NEIGHBORS, SCALED_MEANS

_BUCKETS = f"""{SCALED_MEANS},
buckets AS (
    SELECT file, scaled, table_no, floor(direction * scaled / 0.1::DOUBLE)::BIGINT AS bucket
    FROM scaled, (VALUES (0, 1), (1, 1), (2, -1), (3, -1), (4, 1)) directions(table_no, direction)
)"""

_CANDIDATES = f"""{_BUCKETS},
met AS (
    SELECT DISTINCT q.file AS query_file, p.file, round(abs(q.scaled - p.scaled), 9) AS distance
    FROM buckets q JOIN buckets p USING (table_no, bucket)
),
candidates AS (SELECT row_number() OVER (PARTITION BY query_file ORDER BY distance, file) AS rank, * FROM met)"""

LSH_HASH = f"WITH {_BUCKETS} SELECT file, table_no, bucket FROM buckets"

LSH_RECOMMEND = f"""
WITH {_CANDIDATES}
SELECT * FROM candidates WHERE rank <= 5 AND query_file = (SELECT min_by(file, md5('42' || file)) FROM scaled)
"""

LSH_NEIGHBORS = f"WITH {_CANDIDATES} SELECT query_file, rank, file, distance FROM candidates WHERE rank <= 5"

LSH_RECALL = f"""
WITH {_CANDIDATES}, {ALL_MEAN_NEIGHBORS}
SELECT query_file AS file, count(c.rank) AS candidates, count(e.rank) FILTER (c.rank <= 5) AS hits,
       hits / count(e.rank) AS recall
FROM candidates c FULL JOIN mean_neighbors e USING (query_file, file) GROUP BY query_file
"""
