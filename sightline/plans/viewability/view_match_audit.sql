WITH views AS (
    SELECT v.log_offset, v.iid, v.event_ms, s.log_offset AS impression_offset,
           v.event_ms - s.event_ms AS wait_ms
    FROM ad_events v LEFT JOIN showings s USING (iid)
    WHERE v.is_view
)
SELECT log_offset,
       CASE WHEN iid IS NULL THEN 'no_iid'
            WHEN event_ms IS NULL THEN 'no_time'
            WHEN impression_offset IS NULL THEN 'no_impression'
            WHEN wait_ms < 0 THEN 'early'
            WHEN wait_ms > 1800000 THEN 'late'
            WHEN row_number() OVER (PARTITION BY iid, wait_ms >= 0 ORDER BY event_ms, log_offset) > 1
                THEN 'repeat'
            ELSE 'counted' END AS outcome,
       impression_offset
FROM views
