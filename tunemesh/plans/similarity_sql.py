"""DuckDB SQL equivalents of the similarity jobs."""

from tunemesh.plans.shared_sql import PROFILE_NEIGHBORS, PROFILES, TRACKS

KNN_PROFILES = f"WITH {PROFILES}, {PROFILE_NEIGHBORS} SELECT * FROM profile_neighbors"

SIMILAR_TRACK_PAIRS = f"""
WITH {PROFILES}, {PROFILE_NEIGHBORS}
SELECT query_file AS file_a, file AS file_b, distance FROM profile_pairs WHERE query_file < file AND distance <= 0.1
"""

SIMILAR_ARTISTS = f"""
WITH {PROFILES}, {TRACKS},
artist_values AS (
    SELECT artist_id, dim, avg(value) AS value FROM tracks JOIN profile_values USING (file) GROUP BY ALL
),
artists AS (SELECT artist_id, list(value ORDER BY dim) AS vector FROM artist_values GROUP BY ALL),
pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, round(list_distance(a.vector, b.vector), 9) AS distance
    FROM artists a JOIN artists b ON a.artist_id <> b.artist_id
)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY distance, similar_artist_id) AS rank,
       similar_artist_id, distance
FROM pairs QUALIFY rank <= 5
"""

TAG_SIMILAR_TRACKS = f"""
WITH {TRACKS},
tagged AS (SELECT DISTINCT track_id, lower(trim(unnest(string_split(tags, ',')), ' ')) AS tag FROM tracks),
sized AS (SELECT *, count(*) OVER (PARTITION BY track_id) AS size FROM tagged WHERE tag <> ''),
pairs AS (
    SELECT a.track_id, b.track_id AS similar_track_id, count(*) AS shared_tags,
           round(count(*) / (min(a.size) + min(b.size) - count(*)), 9) AS similarity
    FROM sized a JOIN sized b ON a.tag = b.tag AND a.track_id <> b.track_id GROUP BY ALL
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, similar_track_id) AS rank,
       similar_track_id, shared_tags, similarity
FROM pairs QUALIFY rank <= 5
"""

PLAYLIST_CONTINUATION = f"""
WITH {PROFILES}, {PROFILE_NEIGHBORS},
members AS (SELECT DISTINCT playlist_id, printf('%06d.mp3', track_id) AS file FROM playlist_entries),
candidates AS (
    SELECT playlist_id, n.file, count(*) AS votes, min(distance) AS distance
    FROM members m JOIN profile_neighbors n ON n.query_file = m.file GROUP BY ALL
)
SELECT playlist_id, row_number() OVER (PARTITION BY playlist_id ORDER BY votes DESC, distance, file) AS rank,
       file, votes, distance
FROM candidates ANTI JOIN members USING (playlist_id, file) QUALIFY rank <= 5
"""

NEIGHBOR_COMPONENTS = f"""
WITH RECURSIVE {PROFILES}, {PROFILE_NEIGHBORS},
mutual AS MATERIALIZED (
    SELECT a.query_file AS file, a.file AS other
    FROM profile_neighbors a JOIN profile_neighbors b ON a.query_file = b.file AND a.file = b.query_file
),
reach AS (
    SELECT file, file AS reached FROM profiles
    UNION
    SELECT r.file, m.other FROM reach r JOIN mutual m ON m.file = r.reached
)
SELECT file, (SELECT count(*) FROM mutual m WHERE m.file = r.file) AS links, min(reached) AS component,
       count(*) AS component_size
FROM reach r GROUP BY file
"""

AUTOPLAY_QUEUE = f"""
WITH RECURSIVE {PROFILES}, {PROFILE_NEIGHBORS},
choices AS MATERIALIZED (FROM profile_neighbors),
queue AS (
    SELECT file AS start_file, 0 AS step, file, 0::DOUBLE AS distance, [file] AS visited FROM profiles
    UNION ALL
    SELECT start_file, step + 1, min_by(n.file, n.rank), min_by(n.distance, n.rank), visited || [min_by(n.file, n.rank)]
    FROM queue q JOIN choices n ON n.query_file = q.file
    WHERE step < 10 AND NOT list_contains(visited, n.file) GROUP BY start_file, step, visited
)
SELECT start_file, step, file, distance FROM queue WHERE step > 0
"""
