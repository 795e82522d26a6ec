"""DuckDB reference queries for the catalog jobs."""

from tunemesh.plans.shared_sql import (
    CSV_RECORDS,
    DOCUMENTS,
    LISTING,
    TRACKS,
    csv_field,
    csv_integer,
)

LIST_AUDIO_FILES = f"""
WITH {LISTING}
SELECT relative_path, regexp_replace(relative_path, '/?[^/]*$', '') AS folder, file_name,
       stem || '.mp3' AS feature_key, track_id, printf('%06d', track_id) AS padded_id
FROM listing WHERE is_playable
"""

BUILD_CATALOG = f"""
WITH {LISTING}, {TRACKS}
SELECT relative_path, file_name, track_id, album_title, artist_name, track_title
FROM listing JOIN tracks USING (track_id) WHERE is_playable
"""

CSV_TO_CATALOG = f"""
WITH {CSV_RECORDS}, {LISTING},
loaded AS (
    SELECT row_number() OVER (ORDER BY export_id, line_no) AS row_no, record_id AS track_id, track_title,
           {csv_integer("album_id")}, album_title, {csv_integer("artist_id")}, artist_name, {csv_integer("genre_id")},
           {csv_field("'tags'")} AS tags, {csv_field("'track_duration'")} AS track_duration, track_listens
    FROM accepted WHERE file_name = 'raw_tracks.csv'
)
SELECT relative_path, file_name, t.* FROM listing l JOIN loaded t ON t.track_id = l.track_id
WHERE is_playable QUALIFY row_no = min(row_no) OVER (PARTITION BY relative_path)
"""

ARTIST_EXISTS = """
SELECT request_id, argument, EXISTS (FROM raw_artists WHERE lower(artist_name) = lower(argument)) AS found
FROM app_requests WHERE route = 'artist'
"""

PLAYBACK_CHUNKS = """
WITH numbered AS (
    SELECT request_id, relative_path, content, unnest(range((octet_length(content) + 1023) // 1024)) AS chunk_no
    FROM app_requests JOIN audio_files ON argument = relative_path WHERE route = 'play'
)
SELECT request_id, chunk_no, relative_path, octet_length(chunk) AS size_bytes, sha256(chunk) AS sha256
FROM (SELECT *, content[chunk_no * 1024 + 1:chunk_no * 1024 + 1024] AS chunk FROM numbered)
"""

PLAYLIST_ADJACENCY = f"""
WITH {TRACKS},
entries AS (
    SELECT playlist_id, track_id, count(*) OVER (PARTITION BY playlist_id) AS size,
           row_number() OVER (PARTITION BY playlist_id ORDER BY list_position, track_id) AS entry_no
    FROM (SELECT DISTINCT * FROM playlist_entries WHERE track_id IS NOT NULL)
)
SELECT e.playlist_id, e.entry_no, e.track_id, n.track_id AS next_track_id, p.track_id AS previous_track_id,
       t.track_title || ' by ' || t.artist_name AS now_playing
FROM entries e
JOIN entries n ON n.playlist_id = e.playlist_id AND n.entry_no = e.entry_no % e.size + 1
JOIN entries p ON p.playlist_id = e.playlist_id AND e.entry_no = p.entry_no % p.size + 1
LEFT JOIN tracks t ON t.track_id = e.track_id
"""

CORPUS_RECONCILIATION = rf"""
WITH {LISTING},
names AS (SELECT file_name AS name, 'audio' AS source FROM listing UNION ALL SELECT file, 'document' FROM feature_docs),
mentions AS (
    SELECT track_id, 'metadata' AS source FROM raw_tracks WHERE track_id IS NOT NULL
    UNION ALL
    SELECT name[:-5]::BIGINT, source FROM names WHERE regexp_full_match(name, '[0-9]{{1,18}}\.(mp3|wav)')
)
SELECT track_id, printf('%06d.mp3', track_id) AS expected_file,
       count(*) FILTER (source = 'metadata') AS metadata_rows, count(*) FILTER (source = 'audio') AS audio_count,
       count(*) FILTER (source = 'document') AS document_count, count(DISTINCT source) = 3 AS is_complete
FROM mentions GROUP BY track_id
"""

REQUEST_OUTCOMES = rf"""
WITH {DOCUMENTS},
asked AS (
    SELECT requested_at::DATE AS request_date, route,
           CASE route WHEN 'play' THEN argument WHEN 'artist' THEN lower(argument)
                ELSE regexp_replace(string_split(argument, '/')[-1], '\.[^.]*$', '') || '.mp3' END AS target
    FROM app_requests WHERE route IN ('play', 'artist', 'recommendation')
),
checked AS (
    SELECT *, CASE route WHEN 'play' THEN EXISTS (FROM audio_files WHERE relative_path = target)
                   WHEN 'artist' THEN EXISTS (FROM raw_artists WHERE lower(artist_name) = target)
                   ELSE EXISTS (FROM documents WHERE is_clean AND file = target) END AS is_served
    FROM asked
)
SELECT request_date, route, count(*) AS requests, count(*) FILTER (is_served) AS served,
       count(DISTINCT target) FILTER (NOT is_served) AS missing_targets, served / requests AS served_share
FROM checked GROUP BY request_date, route
"""

RECORD_COUNTS = """
SELECT 'files_found' AS measure, count(*) AS total FROM audio_files
UNION ALL SELECT 'mp3_files', count(*) FROM audio_files WHERE relative_path LIKE '%.mp3'
UNION ALL SELECT 'documents_stored', count(*) FROM feature_docs
UNION ALL SELECT 'files_stored', count(DISTINCT file) FROM feature_docs
UNION ALL SELECT 'feature_messages_received', count(*) FROM feature_messages
UNION ALL SELECT 'feature_messages_sent', count(DISTINCT (msg_partition, msg_offset)) FROM feature_messages
UNION ALL SELECT 'audio_messages_received', count(*) FROM audio_messages
UNION ALL SELECT 'audio_messages_sent', count(DISTINCT (msg_partition, msg_offset)) FROM audio_messages
"""
