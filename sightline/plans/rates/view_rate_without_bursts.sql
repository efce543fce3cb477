WITH bursty AS (
    SELECT DISTINCT uid, true AS is_bursty
    FROM ad_events
    WHERE is_imp AND event_ms IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY uid ORDER BY event_ms RANGE 60000 PRECEDING) >= 10
)
SELECT category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate,
       count(*) FILTER (is_view AND is_bursty IS NULL) AS net_view_ct,
       count(*) FILTER (is_imp AND is_bursty IS NULL) AS net_imp_ct,
       round(CAST(CAST(net_view_ct / nullif(net_imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS net_view_rate
FROM pairs LEFT JOIN bursty USING (uid)
GROUP BY category
