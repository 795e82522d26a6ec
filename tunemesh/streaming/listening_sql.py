"""DuckDB reference queries for the final output of the play streaming jobs, computed over all plays."""

from tunemesh.plans.shared_sql import (
    DISTINCT_PLAYS,
    LISTENING_HISTORY,
    PROFILE_NEIGHBORS,
    PROFILES,
)

PLAYBACK_HISTORY = f"""
WITH {DISTINCT_PLAYS}
SELECT user_id, track_id, count(*) AS play_count,
       coalesce(sum(ms_played) FILTER (ms_played > 0), 0)::BIGINT AS total_ms,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM distinct_plays WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL
"""

TRENDING_TRACKS = f"""
WITH {DISTINCT_PLAYS},
daily AS (
    SELECT played_at::DATE AS play_date, track_id, count(*) AS play_count, count(DISTINCT user_id) AS listeners
    FROM distinct_plays WHERE track_id IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
)
SELECT play_date, row_number() OVER (PARTITION BY play_date ORDER BY play_count DESC, track_id) AS rank, track_id,
       play_count, listeners
FROM daily QUALIFY rank <= 10
"""

LISTENING_SESSIONS = f"""
WITH {DISTINCT_PLAYS},
paused AS (
    SELECT *, played_at - lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) > INTERVAL 30 MINUTE AS is_break
    FROM distinct_plays WHERE user_id IS NOT NULL AND played_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_id ORDER BY played_at) AS session_no FROM paused
)
SELECT user_id, min(played_at) AS started_at, max(played_at) AS last_played_at, count(*) AS play_count,
       count(DISTINCT track_id) AS tracks
FROM numbered GROUP BY user_id, session_no
"""

ACTIVITY_RECOMMENDATIONS = f"""
WITH {LISTENING_HISTORY}, {PROFILES}, {PROFILE_NEIGHBORS},
played AS (SELECT user_id, printf('%06d.mp3', track_id) AS file, play_count FROM heard),
points AS (
    SELECT user_id, n.file, sum(play_count)::BIGINT AS score
    FROM played p JOIN profile_neighbors n ON n.query_file = p.file GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, file) AS rank, file, score
FROM points ANTI JOIN played USING (user_id, file) QUALIFY rank <= 5
"""
