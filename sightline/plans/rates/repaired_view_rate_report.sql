WITH all_events AS (
    SELECT placement, clean_ua, is_view, is_imp, false AS is_recovered FROM ad_events
    UNION ALL
    SELECT p, clean_ua, event_code = 'view', event_code = 'impression', true FROM recovered_events
)
SELECT clean_ua, category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       count(*) FILTER (is_view AND is_recovered) AS recovered_view_ct,
       count(*) FILTER (is_imp AND is_recovered) AS recovered_imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM all_events JOIN lookup_rows USING (placement)
GROUP BY clean_ua, category
HAVING view_ct > 0 AND imp_ct > 0
