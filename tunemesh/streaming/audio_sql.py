"""DuckDB reference queries for the final output of the audio streaming jobs, computed over all messages."""

from tunemesh.streaming.consumers_sql import AUDIO_MESSAGES

CONSUME_AUDIO = f"""
WITH {AUDIO_MESSAGES},
latest AS (
    SELECT name AS file_name, count(*) AS messages, max_by(data, (appended_at, msg_partition, msg_offset)) AS data
    FROM checked_audio WHERE reason IS NULL GROUP BY name
),
spelled AS (SELECT *, [printf('%02x', unicode(c)) FOR c IN regexp_extract_all(data, '(?s).')] AS digits FROM latest)
SELECT file_name, messages, len(digits) AS size_bytes,
       sha256(unhex(coalesce(list_aggregate(digits, 'string_agg', ''), ''))) AS sha256
FROM spelled
"""

REASSEMBLE_CHUNKS = """
WITH transfers AS (
    SELECT transfer_id, min(file_name) AS file_name, max(chunk_count) AS expected FROM audio_chunks GROUP BY ALL
),
winners AS (
    SELECT transfer_id, chunk_no, max_by(chunk, (sent_at, hex(chunk))) AS chunk
    FROM audio_chunks JOIN transfers USING (transfer_id)
    WHERE chunk IS NOT NULL AND chunk_no BETWEEN 0 AND expected - 1 GROUP BY ALL
),
joined AS (
    SELECT transfer_id, file_name, expected, count(chunk)::INT AS received,
           expected > 0 AND received = expected AS is_complete,
           if(is_complete, unhex(string_agg(hex(chunk), '' ORDER BY chunk_no)), NULL) AS content
    FROM transfers LEFT JOIN winners USING (transfer_id) GROUP BY transfer_id, file_name, expected
)
SELECT * EXCLUDE content, octet_length(content) AS size_bytes, sha256(content) AS sha256 FROM joined
"""
