"""DuckDB reference queries for the personalised recommendation jobs."""

from tunemesh.plans.shared_sql import LISTENING_HISTORY, PROFILES


def _colistening_ctes(interactions_table: str) -> str:
    return f"""
audiences AS (SELECT user_id, track_id, count(*) OVER (PARTITION BY track_id) AS users FROM {interactions_table}),
shared AS (
    SELECT a.track_id, b.track_id AS similar_track_id, count(*) AS shared_users,
           round(count(*) / sqrt(min(a.users) * min(b.users)), 9) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.track_id <> b.track_id GROUP BY ALL
),
listener_neighbors AS (
    SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, similar_track_id) AS rank,
           similar_track_id, shared_users, similarity
    FROM shared QUALIFY rank <= 5
),
scores AS (
    SELECT user_id, similar_track_id AS track_id, round(sum(similarity), 9) AS score
    FROM {interactions_table} JOIN listener_neighbors USING (track_id) GROUP BY ALL
),
colisten AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id) AS rank, track_id, score
    FROM scores ANTI JOIN {interactions_table} USING (user_id, track_id) QUALIFY rank <= 5
)"""


_TASTE = rf"""{PROFILES},
named AS (
    SELECT file, try_cast(regexp_extract(file, '^([0-9]{{1,18}})\.mp3$', 1) AS BIGINT) AS track_id, vector
    FROM profiles WHERE printf('%06d.mp3', track_id) = file
),
taste_values AS (
    SELECT user_id, dim, sum(value * play_count) / sum(play_count) AS value
    FROM heard JOIN named USING (track_id) JOIN profile_values USING (file) GROUP BY ALL
),
tastes AS (SELECT user_id, list(value ORDER BY dim) AS vector FROM taste_values GROUP BY ALL),
distances AS (SELECT user_id, track_id, round(list_distance(t.vector, n.vector), 9) AS distance FROM tastes t, named n),
taste AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY distance, track_id) AS rank, track_id, distance
    FROM distances ANTI JOIN heard USING (user_id, track_id) QUALIFY rank <= 5
)"""

HELD_OUT_SPLIT = f"""{LISTENING_HISTORY},
split AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_received_at DESC, track_id DESC)
              <= count(*) OVER (PARTITION BY user_id) // 5 AS is_held_out
    FROM heard
),
training AS (FROM split WHERE NOT is_held_out)"""

COLISTEN_NEIGHBORS = f"WITH {LISTENING_HISTORY}, {_colistening_ctes('heard')} SELECT * FROM listener_neighbors"

COLISTEN_RECOMMENDATIONS = (
    f"WITH {LISTENING_HISTORY}, {_colistening_ctes('heard')} SELECT * FROM colisten"
)

TASTE_RECOMMENDATIONS = f"WITH {LISTENING_HISTORY}, {_TASTE} SELECT * FROM taste"

HYBRID_RECOMMENDATIONS = f"""
WITH {LISTENING_HISTORY}, {_colistening_ctes("heard")}, {_TASTE},
blend AS (
    SELECT user_id, track_id, round(coalesce(1 / c.rank, 0) + coalesce(1 / t.rank, 0), 9) AS score,
           CASE WHEN c.rank IS NULL THEN 'taste' WHEN t.rank IS NULL THEN 'colisten' ELSE 'both' END AS source
    FROM colisten c FULL JOIN taste t USING (user_id, track_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id) AS rank, track_id, score, source
FROM blend QUALIFY rank <= 5
"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {HELD_OUT_SPLIT}, {_colistening_ctes("training")},
chart AS (SELECT track_id, count(*) AS users FROM training GROUP BY ALL),
popular AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY users DESC, track_id) AS rank, track_id
    FROM (FROM (SELECT DISTINCT user_id FROM training), chart) ANTI JOIN training USING (user_id, track_id)
    QUALIFY rank <= 5
),
methods(method) AS (VALUES ('popular'), ('colisten')),
suggested AS (
    SELECT 'popular' AS method, * FROM popular UNION ALL SELECT 'colisten', user_id, rank, track_id FROM colisten
),
per_user AS (
    SELECT method, user_id, count(*) AS wanted, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (FROM split, methods WHERE is_held_out) LEFT JOIN suggested USING (method, user_id, track_id) GROUP BY ALL
)
SELECT method, count(user_id) AS users, avg(hits / 5) AS precision_at_5, avg(hits / wanted) AS recall_at_5,
       avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(wanted, 5))])) AS ndcg_at_5
FROM methods LEFT JOIN per_user USING (method) GROUP BY method
"""
