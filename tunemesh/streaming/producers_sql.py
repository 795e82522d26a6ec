"""DuckDB reference queries for the final contents of the producers' topics."""

from tunemesh.plans.shared_sql import SCALED_MEANS

PUBLISH_FEATURES = (
    f"WITH {SCALED_MEANS} SELECT file, 1 AS dimensions, mean AS feature FROM means"
)

PUBLISH_AUDIO = """
SELECT relative_path, string_split(relative_path, '/')[-1] AS file_name,
       if(octet_length(content) > 1048576, 'too_large', 'sent') AS status, octet_length(content) AS size_bytes,
       if(status = 'sent', sha256(content), NULL) AS sha256
FROM audio_files WHERE relative_path LIKE '%.mp3'
"""
