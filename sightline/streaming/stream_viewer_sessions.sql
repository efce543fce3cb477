WITH paused AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY uid ORDER BY event_ms) AS pause_ms
    FROM timely_events
    WHERE uid IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY uid ORDER BY event_ms) AS visit_no
    FROM paused
)
SELECT uid, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       count(*) FILTER (is_view) AS view_ct
FROM numbered
GROUP BY uid, visit_no
