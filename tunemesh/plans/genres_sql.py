"""DuckDB reference queries for the genre jobs."""

from tunemesh.plans.shared_sql import (
    ALL_MEAN_NEIGHBORS,
    DISTINCT_PLAYS,
    GENRE_ROOTS,
    PROFILE_NEIGHBORS,
    PROFILES,
    PROFILES_OF_DOCUMENTS,
    SCALED_MEANS,
    TRACKS,
)

GENRE_TREE = f"""
WITH {GENRE_ROOTS}
SELECT genre_id,
       CASE WHEN root_id IS NOT NULL THEN 'ok'
            WHEN genre_id IN (SELECT genre_id FROM climbs WHERE list_contains(path, above)) THEN 'cycle'
            ELSE 'orphan' END AS status,
       root_id, (len(path) - 1)::INT AS depth, list_aggregate(path, 'string_agg', '/') AS id_path
FROM raw_genres LEFT JOIN roots USING (genre_id)
"""

GENRE_DISTRIBUTION = f"""
WITH {GENRE_ROOTS}, {TRACKS}
SELECT g.genre_id, g.genre_title, count(*) FILTER (t.genre_id = g.genre_id) AS own_tracks,
       count(track_id) AS family_tracks, count(DISTINCT artist_id) AS family_artists,
       count(track_id) / greatest((SELECT count(*) FROM tracks), 1) AS share
FROM raw_genres g JOIN climbs c ON c.ancestor = g.genre_id LEFT JOIN tracks t ON t.genre_id = c.genre_id
GROUP BY g.genre_id, g.genre_title
"""

GENRE_SOUND_PROFILES = f"""
WITH {GENRE_ROOTS}, {TRACKS}, {PROFILES}
SELECT root_id, dim::INT AS dim, count(*) AS tracks, avg(value) AS mean, round(stddev_samp(value), 9) AS std
FROM tracks JOIN roots USING (genre_id) JOIN profile_values USING (file) GROUP BY ALL
"""

GENRE_CHARTS = f"""
WITH {GENRE_ROOTS}, {TRACKS}, {DISTINCT_PLAYS},
counted AS (
    SELECT root_id, track_id, track_title, count(DISTINCT user_id) AS listeners, count(*) AS play_count
    FROM distinct_plays JOIN tracks USING (track_id) JOIN roots USING (genre_id) GROUP BY ALL
)
SELECT root_id, row_number() OVER (PARTITION BY root_id ORDER BY listeners DESC, play_count DESC, track_id) AS rank,
       track_id, track_title, listeners, play_count
FROM counted QUALIFY rank <= 10
"""

NEIGHBOR_GENRE_AGREEMENT = f"""
WITH {GENRE_ROOTS}, {TRACKS}, {SCALED_MEANS}, {ALL_MEAN_NEIGHBORS}, {PROFILES_OF_DOCUMENTS}, {PROFILE_NEIGHBORS},
rooted AS (SELECT file, root_id FROM tracks JOIN roots USING (genre_id)),
neighbors AS (
    SELECT 'mean' AS method, query_file, file FROM mean_neighbors WHERE query_file <> file
    UNION ALL
    SELECT 'profile', query_file, file FROM profile_neighbors
),
checked AS (
    SELECT method, a.root_id = b.root_id AS agrees
    FROM neighbors n JOIN rooted a ON a.file = n.query_file JOIN rooted b ON b.file = n.file
)
SELECT method, count(agrees) AS pairs, count(*) FILTER (agrees) AS matches, matches / nullif(pairs, 0) AS agreement
FROM (VALUES ('mean'), ('profile')) methods(method) LEFT JOIN checked USING (method) GROUP BY method
"""
