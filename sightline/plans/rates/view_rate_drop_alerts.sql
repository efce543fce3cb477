WITH days AS (
    SELECT clean_ua, event_day,
           count(*) FILTER (is_view) AS view_ct,
           count(*) FILTER (is_imp) AS imp_ct
    FROM ad_events
    WHERE event_day IS NOT NULL
    GROUP BY clean_ua, event_day
),
based AS (
    SELECT days.*,
           CAST(coalesce(sum(past.view_ct), 0) AS BIGINT) AS base_view_ct,
           CAST(coalesce(sum(past.imp_ct), 0) AS BIGINT) AS base_imp_ct
    FROM days
    LEFT JOIN days past
      ON past.clean_ua = days.clean_ua AND days.event_day - past.event_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *,
       imp_ct * base_view_ct / nullif(base_imp_ct, 0) AS expected_views,
       base_imp_ct > 0 AND imp_ct * base_view_ct >= 10 * base_imp_ct
           AND 2 * view_ct * base_imp_ct < imp_ct * base_view_ct AS is_alert
FROM based
WHERE imp_ct > 0
