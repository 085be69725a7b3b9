WITH attempts AS (
    SELECT DISTINCT payload_id, source_id, source_song_id, fetched_at,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
            THEN (body ->> '$.error') IS NOT NULL ELSE true
        END AS failed
    FROM popularity_payload
), paused AS (
    SELECT *, fetched_at > lag(fetched_at) OVER in_order + INTERVAL 5 MINUTES AS starts_burst
    FROM attempts
    WINDOW in_order AS (PARTITION BY source_id, source_song_id ORDER BY fetched_at, payload_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER in_order AS burst_no
    FROM paused
    WINDOW in_order AS (PARTITION BY source_id, source_song_id ORDER BY fetched_at, payload_id)
)
SELECT source_id, source_song_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
    count(*) AS num_attempts, count(*) FILTER (failed) AS num_failed,
    NOT last(failed ORDER BY fetched_at, payload_id) AS recovered
FROM numbered
GROUP BY source_id, source_song_id, burst_no
HAVING num_failed > 0
