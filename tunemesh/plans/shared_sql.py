"""Shared CTEs and expressions for the DuckDB reference queries.

Each `*_sql` module defines the expected results of its corresponding jobs in the simplest SQL, including brute-force
pairwise comparisons. Tests run these queries on small tables and compare them with the job output. No job uses them.
"""


def mean_neighbors(cte_name: str, queries: str, points: str = "scaled") -> str:
    """Build a CTE with the five nearest `points` (file, scaled) for each row of `queries` (query_file, scaled)."""
    return f"""
{cte_name} AS (
    SELECT q.query_file, row_number() OVER (PARTITION BY q.query_file ORDER BY round(abs(q.scaled - p.scaled), 9),
           p.file) AS rank, p.file, round(abs(q.scaled - p.scaled), 9) AS distance
    FROM {queries} q, {points} p QUALIFY rank <= 5
)"""


def csv_field(name_expr: str) -> str:
    return f"nullif(fields[list_position(header, {name_expr})], '')"


def csv_integer(column_name: str) -> str:
    return f"try_cast(regexp_extract({csv_field(repr(column_name))}, '^-?[0-9]{{1,18}}$') AS BIGINT) AS {column_name}"


DOCUMENTS = """
stacked AS (
    SELECT *, spectral_centroid || mfcc || zero_crossing_rate AS matrix_rows FROM feature_docs
),
documents AS (
    SELECT *, flatten(matrix_rows) AS entries,
           mfcc IS NULL OR spectral_centroid IS NULL OR zero_crossing_rate IS NULL
               OR len([r FOR r IN matrix_rows IF r IS NULL]) + len([v FOR v IN entries IF v IS NULL]) > 0 AS has_nulls,
           NOT has_nulls AND len([v FOR v IN entries IF NOT isfinite(v)]) = 0 AS is_clean
    FROM stacked
)"""

SCALED_MEANS = f"""{DOCUMENTS},
means AS (
    SELECT file, doc_id, coalesce(list_avg(entries), 0) AS mean FROM documents WHERE is_clean AND file IS NOT NULL
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY file)
),
scaled AS (
    SELECT *, min(mean) OVER () AS lo, max(mean) OVER () AS hi,
           round(if(lo = hi, 0.5, (mean - lo) / (hi - lo)), 9) AS scaled
    FROM means
)"""

ALL_MEAN_NEIGHBORS = mean_neighbors(
    "mean_neighbors", "(SELECT file AS query_file, scaled FROM scaled)"
)

PROFILES_OF_DOCUMENTS = """
profiles AS (
    SELECT file, doc_id, [list_avg(r) FOR r IN matrix_rows] AS vector FROM documents
    WHERE is_clean AND file IS NOT NULL AND len(spectral_centroid) = 1 AND len(mfcc) = 20
      AND len(zero_crossing_rate) = 1 AND list_min([len(r) FOR r IN matrix_rows]) > 0
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY file)
),
profile_values AS (
    SELECT file, doc_id, generate_subscripts(vector, 1) - 1 AS dim, unnest(vector) AS value FROM profiles
)"""

PROFILES = f"{DOCUMENTS}, {PROFILES_OF_DOCUMENTS}"

PROFILE_NEIGHBORS = """
profile_pairs AS (
    SELECT q.file AS query_file, p.file, round(list_distance(q.vector, p.vector), 9) AS distance
    FROM profiles q JOIN profiles p ON p.file <> q.file
),
profile_neighbors AS (
    SELECT query_file, row_number() OVER (PARTITION BY query_file ORDER BY distance, file) AS rank, file, distance
    FROM profile_pairs QUALIFY rank <= 5
)"""

LISTING = r"""
listing AS (
    SELECT relative_path, string_split(relative_path, '/')[-1] AS file_name,
           regexp_replace(file_name, '\.[^.]*$', '') AS stem,
           if(regexp_full_match(stem, '[0-9]{1,18}'), try_cast(stem AS BIGINT), NULL) AS track_id,
           relative_path LIKE '%.mp3' OR relative_path LIKE '%.wav' AS is_playable
    FROM audio_files
)"""

TRACKS = """
tracks AS (
    SELECT *, printf('%06d.mp3', track_id) AS file FROM raw_tracks WHERE track_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY track_id)
)"""

GENRE_ROOTS = """
climbs AS (
    WITH RECURSIVE climb AS (
        SELECT genre_id, genre_id AS ancestor, genre_parent_id AS above, [genre_id] AS path FROM raw_genres
        UNION ALL
        SELECT c.genre_id, g.genre_id, g.genre_parent_id, [g.genre_id] || c.path
        FROM climb c JOIN raw_genres g ON g.genre_id = c.above WHERE NOT list_contains(c.path, g.genre_id)
    )
    FROM climb
),
roots AS (SELECT genre_id, ancestor AS root_id, path FROM climbs WHERE above IS NULL)"""

VALID_DURATION = (
    "regexp_full_match(track_duration, '[0-9]{1,4}:[0-5][0-9](:[0-5][0-9])?')"
)

CSV_LINES = r"""
csv_files AS (
    SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM metadata_files WHERE (len(content) - len(replace(content, '"', ''))) % 2 = 0
),
csv_lines AS (
    SELECT export_id, file_name, exported_at, line_no,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM (SELECT *, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM csv_files)
)"""

CSV_RECORDS = f"""{CSV_LINES},
csv_records AS (
    SELECT r.*, h.fields AS header FROM csv_lines r JOIN csv_lines h USING (export_id)
    WHERE h.line_no = 1 AND r.line_no > 1
),
accepted AS (
    SELECT *, {csv_field("file_name[5:-6] || '_id'")} AS id_text, try_cast(id_text AS BIGINT) AS record_id,
           {csv_field("'track_title'")} AS track_title, {csv_field("'album_title'")} AS album_title,
           {csv_field("'artist_name'")} AS artist_name, {csv_field("'track_listens'")} AS listens_text,
           if(regexp_full_match(listens_text, '-?[0-9]{{1,18}}'), try_cast(listens_text AS BIGINT), NULL)
               AS track_listens
    FROM csv_records
    WHERE file_name IN ('raw_tracks.csv', 'raw_artists.csv', 'raw_albums.csv')
      AND len(fields) = len(header) AND regexp_full_match(id_text, '[0-9]{{1,18}}')
)"""

DISTINCT_PLAYS = "distinct_plays AS (SELECT DISTINCT * FROM plays)"

LISTENING_HISTORY = """
heard AS (
    SELECT user_id, track_id, count(DISTINCT play_id) AS play_count, min(received_at) AS first_received_at
    FROM plays WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL
)"""
