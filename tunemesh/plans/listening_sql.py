"""DuckDB reference queries for the listening statistics jobs."""

from tunemesh.plans.shared_sql import DISTINCT_PLAYS

TRANSITION_COUNTS = f"""
WITH {DISTINCT_PLAYS},
steps AS (
    SELECT track_id, lead(track_id) OVER in_order AS next_track_id, lead(played_at) OVER in_order - played_at AS pause
    FROM distinct_plays WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND played_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at, play_id)
)
SELECT track_id, next_track_id, count(*) AS transitions
FROM steps WHERE next_track_id <> track_id AND pause <= INTERVAL 30 MINUTE GROUP BY ALL
"""

RECOMMENDATION_ENGAGEMENT = f"""
WITH {DISTINCT_PLAYS}
SELECT received_at::DATE AS received_date, coalesce(lower(origin), 'unknown') AS origin, count(*) AS play_count,
       count(*) FILTER (lower(end_reason) = 'finished') AS finished,
       count(*) FILTER (lower(end_reason) IN ('next', 'previous')) AS skipped,
       count(DISTINCT user_id) AS listeners, finished / play_count AS finish_rate
FROM distinct_plays GROUP BY 1, 2
"""

NEXT_TRACK_TRANSITIONS = f"""
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY transitions DESC, next_track_id) AS rank,
       next_track_id, transitions, transitions / sum(transitions) OVER (PARTITION BY track_id) AS probability
FROM ({TRANSITION_COUNTS}) QUALIFY rank <= 5
"""
