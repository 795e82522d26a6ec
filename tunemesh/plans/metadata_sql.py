"""DuckDB reference queries for the metadata jobs."""

from tunemesh.plans.shared_sql import (
    CSV_LINES,
    CSV_RECORDS,
    TRACKS,
    VALID_DURATION,
    csv_field,
)

LOAD_METADATA = f"""
WITH {CSV_RECORDS}
SELECT export_id, file_name, record_id, track_title, album_title, artist_name, track_listens FROM accepted
"""

TRACK_LISTING = f"""
WITH {CSV_RECORDS}
SELECT export_id, coalesce({csv_field("'track_title'")}, '') AS title,
       coalesce({csv_field("'artist_name'")}, '') AS artist, coalesce({csv_field("'album_title'")}, '') AS album,
       coalesce({csv_field("'track_id'")}, '') AS file_name
FROM csv_records r WHERE r.file_name = 'raw_tracks.csv'
"""

INFER_METADATA_TYPES = rf"""
WITH {CSV_RECORDS},
cells AS (SELECT file_name, unnest(header) AS column_name, unnest(fields) AS text FROM accepted)
SELECT file_name, column_name,
       CASE WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(field) AS filled, count(*) - count(field) AS blank
FROM (SELECT *, nullif(text, '') AS field FROM cells) GROUP BY ALL
"""

LOAD_MULTI_HEADER_CSV = f"""
WITH {CSV_LINES},
marked AS (
    SELECT *, min(line_no) FILTER (fields[1] = 'track_id') OVER (PARTITION BY export_id) AS marker,
           first(len(fields)) OVER (PARTITION BY export_id ORDER BY line_no) AS width
    FROM csv_lines WHERE file_name IN ('tracks.csv', 'features.csv')
),
cells AS (SELECT *, unnest(range(2, width + 1)) AS place FROM marked),
names AS (
    SELECT export_id, place, string_agg(coalesce(fields[place], ''), '.' ORDER BY line_no) AS column_name
    FROM cells WHERE line_no < marker GROUP BY ALL
)
SELECT export_id, fields[1]::BIGINT AS track_id, column_name, nullif(fields[place], '') AS field
FROM cells JOIN names USING (export_id, place)
WHERE line_no > marker AND len(fields) = width AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
"""

METADATA_UPSERT = f"""
WITH {CSV_RECORDS}, {TRACKS},
changes AS (
    SELECT record_id AS track_id, track_title, album_title, artist_name, track_listens, export_id
    FROM accepted WHERE file_name = 'raw_tracks.csv'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC, export_id DESC, line_no DESC) = 1
)
SELECT c.*, CASE WHEN t.track_id IS NULL THEN 'inserted'
                 WHEN (c.track_title, c.album_title, c.artist_name, c.track_listens)
                      IS DISTINCT FROM (t.track_title, t.album_title, t.artist_name, t.track_listens) THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM changes c LEFT JOIN tracks t ON t.track_id = c.track_id
UNION ALL
SELECT track_id, track_title, album_title, artist_name, track_listens, NULL, 'unchanged'
FROM tracks ANTI JOIN changes USING (track_id)
"""

METADATA_AUDIT = f"""
WITH checks AS (
    SELECT row_no, track_id, track_id IS NULL AS no_id,
           EXISTS (FROM raw_tracks o WHERE o.track_id = t.track_id AND o.row_no < t.row_no) AS repeated_id,
           coalesce(track_title, '') = '' AS no_title,
           artist_id IS NOT NULL AND NOT EXISTS (FROM raw_artists a WHERE a.artist_id = t.artist_id) AS unknown_artist,
           artist_name IS NOT NULL AND EXISTS (FROM raw_artists a WHERE a.artist_id = t.artist_id) AND NOT EXISTS (
               FROM raw_artists a WHERE a.artist_id = t.artist_id AND lower(a.artist_name) = lower(t.artist_name)
           ) AS artist_name_differs,
           genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM raw_genres) AS unknown_genre,
           NOT {VALID_DURATION} AS bad_duration, track_listens < 0 AS negative_listens
    FROM raw_tracks t
)
SELECT row_no, fault, track_id
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (row_no, track_id)) INTO NAME fault VALUE applies) WHERE applies
"""

ARTIST_SUMMARY = f"""
WITH {TRACKS},
timed AS (
    SELECT *, list_reverse(string_split(if({VALID_DURATION}, track_duration, '0:00'), ':')::BIGINT[]) AS parts
    FROM tracks
)
SELECT artist_id, (SELECT min(a.artist_name) FROM raw_artists a WHERE a.artist_id = t.artist_id) AS artist_name,
       count(*) AS tracks, count(DISTINCT album_id) AS albums,
       coalesce(sum(track_listens) FILTER (track_listens >= 0), 0)::BIGINT AS listens,
       sum(parts[1] + 60 * parts[2] + 3600 * coalesce(parts[3], 0))::BIGINT AS seconds
FROM timed t WHERE artist_id IS NOT NULL GROUP BY artist_id
"""
