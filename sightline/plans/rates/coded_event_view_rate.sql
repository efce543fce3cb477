WITH translated AS (
    SELECT clean_ua, category, event_name IS NOT NULL AS is_coded,
           coalesce(event_name, event_code) = 'view' AS is_view,
           coalesce(event_name, event_code) = 'impression' AS is_imp
    FROM ad_events JOIN lookup_rows USING (placement) LEFT JOIN event_codes USING (event_code)
)
SELECT clean_ua, category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       count(*) FILTER (is_view AND is_coded) AS coded_view_ct,
       count(*) FILTER (is_imp AND is_coded) AS coded_imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM translated
GROUP BY clean_ua, category
HAVING view_ct > 0 AND imp_ct > 0
