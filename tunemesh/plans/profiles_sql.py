"""DuckDB reference queries for the profile jobs."""

from tunemesh.plans.shared_sql import PROFILES

TRACK_PROFILES = f"WITH {PROFILES} SELECT file, dim::INT AS dim, doc_id, value AS mean FROM profile_values"

MINMAX_PROFILES = f"""
WITH {PROFILES}
SELECT file, dim::INT AS dim, min(value) OVER same AS lo, max(value) OVER same AS hi,
       round(if(lo = hi, 0.5, (value - lo) / (hi - lo)), 9) AS scaled
FROM profile_values WINDOW same AS (PARTITION BY dim)
"""

STANDARDIZE = f"""
WITH {PROFILES},
moments AS (SELECT dim, avg(value) AS mean, stddev_samp(value) AS deviation FROM profile_values GROUP BY dim)
SELECT file, dim::INT AS dim, round(if(deviation > 1e-12, (value - mean) / deviation, 0), 6) AS z
FROM profile_values JOIN moments USING (dim)
"""
