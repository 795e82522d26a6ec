"""DuckDB reference queries for the feature store jobs."""

from tunemesh.plans.shared_sql import DOCUMENTS

_STANDARD_SHAPE = """
len(mfcc) = 20 AND len(spectral_centroid) = 1 AND len(zero_crossing_rate) = 1
AND len([r FOR r IN matrix_rows IF len(r) = len(matrix_rows[1])]) = 22
"""

FEATURE_STORE_PREVIEW = """
SELECT doc_id, file, len(mfcc)::INT AS mfcc_rows, len(mfcc[1])::INT AS frames FROM feature_docs ORDER BY doc_id LIMIT 5
"""

SAMPLE_QUERY_TRACKS = """
SELECT row_number() OVER (ORDER BY md5('42' || file), file) AS draw_no, file
FROM (SELECT DISTINCT file FROM feature_docs WHERE file IS NOT NULL) QUALIFY draw_no <= 100
"""

FEATURE_STORE_ROUNDTRIP = """
WITH flat AS (
    SELECT doc_id, file, [mfcc, spectral_centroid, zero_crossing_rate] AS matrices, flatten(matrices) AS all_rows,
           flatten(all_rows) AS entries, [abs(v) FOR v IN entries IF isfinite(v)] AS sizes
    FROM feature_docs
)
SELECT doc_id, file, len([m FOR m IN matrices IF m IS NULL])::INT AS null_matrices, len(all_rows) AS matrix_rows,
       len(sizes) AS finite_values, len(entries) - len(sizes) AS other_values, coalesce(list_sum(sizes), 0) AS abs_total
FROM flat
"""

FEATURE_STORE_AUDIT = f"""
WITH {DOCUMENTS}
SELECT doc_id, file,
       CASE WHEN file IS NULL THEN 'no_name' WHEN has_nulls THEN 'null_data' WHEN NOT is_clean THEN 'not_finite'
            WHEN len(entries) = 0 THEN 'empty' WHEN NOT ({_STANDARD_SHAPE}) THEN 'bad_shape'
            WHEN list_min(entries) < -1e-6 OR list_max(entries) > 1 + 1e-6 THEN 'unscaled' ELSE 'ok' END AS status,
       file IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY file) AS is_repeat
FROM documents
"""

FEATURE_STORE_UPSERT = f"""
WITH {DOCUMENTS}
SELECT file, doc_id, len(entries) AS value_count, coalesce(list_avg(entries), 0) AS mean
FROM documents WHERE is_clean AND file IS NOT NULL QUALIFY doc_id = max(doc_id) OVER (PARTITION BY file)
"""

MINMAX_PER_TRACK = """
WITH matrices AS (
    UNPIVOT feature_docs ON mfcc, spectral_centroid, zero_crossing_rate INTO NAME feature VALUE matrix
),
matrix_rows AS (
    SELECT doc_id, feature, generate_subscripts(matrix, 1) - 1 AS coefficient, unnest(matrix) AS entries FROM matrices
),
entries AS (SELECT doc_id, feature, coefficient, unnest(entries) AS value FROM matrix_rows)
SELECT doc_id, feature, coefficient::INT AS coefficient, min(value) AS lo, max(value) AS hi, count(*) AS frames,
       if(hi - lo <= 1e-9, 0, (avg(value) - lo) / (hi - lo)) AS scaled_mean
FROM entries WHERE isfinite(value) GROUP BY doc_id, feature, coefficient
"""

FRAME_TABLE = f"""
WITH {DOCUMENTS}
SELECT doc_id, (generate_subscripts(mfcc[1], 1) - 1)::INT AS frame, file, unnest(spectral_centroid[1]) AS centroid,
       unnest(zero_crossing_rate[1]) AS zcr, {", ".join(f"unnest(mfcc[{n + 1}]) AS mfcc_{n}" for n in range(20))}
FROM documents WHERE {_STANDARD_SHAPE}
"""
