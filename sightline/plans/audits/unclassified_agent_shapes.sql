WITH shapes AS (
    SELECT regexp_replace(user_agent, '[0-9]+', '#', 'g') AS shape, count(*) AS event_ct,
           count(DISTINCT user_agent) AS agent_ct, min(user_agent) AS example_agent
    FROM ad_events
    WHERE clean_ua = 'Other'
    GROUP BY shape
)
SELECT CAST(row_number() OVER (ORDER BY event_ct DESC, shape) AS INTEGER) AS rank_no, *
FROM shapes
QUALIFY rank_no <= 50
