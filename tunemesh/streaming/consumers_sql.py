"""DuckDB reference queries for the final output of the topic consumers, computed over the message tables."""


def _validated_messages_cte(
    name: str, table: str, name_field: str, data_field: str, data_predicate: str
) -> str:
    """Build the CTE `name` of deduplicated messages, with `name`, `data` (as text) and rejection `reason` columns."""
    return rf"""
{name}_texts AS (SELECT DISTINCT *, try(decode(msg_value)) AS text FROM {table}),
{name}_objects AS (
    SELECT *, CASE WHEN NOT json_valid(text) THEN NULL
                   WHEN regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[]}}]')
                       THEN NULL
                   WHEN json_type(text) = 'OBJECT' THEN text END AS object
    FROM {name}_texts
),
{name} AS (
    SELECT *, object ->> '{name_field}' AS name, object ->> '{data_field}' AS data,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN object IS NULL THEN 'malformed'
                WHEN json_type(object, '{name_field}') IS DISTINCT FROM 'VARCHAR' THEN 'bad_name'
                WHEN ({data_predicate}) IS NOT TRUE THEN 'bad_data' END AS reason
    FROM {name}_objects
)"""


_IS_SINGLE_NUMBER = """
json_array_length(object, 'features') = 1 AND json_type(object, '$.features[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
AND isfinite(try_cast(object ->> '$.features[0]' AS DOUBLE))
"""
_IS_BYTE_STRING = r"json_type(object, 'audio_data') = 'VARCHAR' AND NOT regexp_matches(data, '[^\x00-\xFF]')"

FEATURE_MESSAGES = f"""{_validated_messages_cte("checked_features", "feature_messages", "file", "features", _IS_SINGLE_NUMBER)},
vectors AS (
    SELECT msg_partition, msg_offset, appended_at, name AS file,
           try_cast(object ->> '$.features[0]' AS DOUBLE) AS feature
    FROM checked_features WHERE reason IS NULL
)"""

AUDIO_MESSAGES = _validated_messages_cte(
    "checked_audio", "audio_messages", "file_name", "audio_data", _IS_BYTE_STRING
)

CONSUME_FEATURES = f"WITH {FEATURE_MESSAGES} SELECT * FROM vectors"

STREAM_REJECTS = f"""
WITH {FEATURE_MESSAGES}, {AUDIO_MESSAGES}
SELECT source, msg_partition, msg_offset, reason, coalesce(octet_length(msg_value), 0) AS size_bytes
FROM (SELECT 'features' AS source, * FROM checked_features UNION ALL SELECT 'audio', * FROM checked_audio)
WHERE reason IS NOT NULL
"""

STREAM_RESUME = """
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
       next_offset - first_offset - messages AS missing_offsets,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM feature_messages) GROUP BY msg_partition
"""
