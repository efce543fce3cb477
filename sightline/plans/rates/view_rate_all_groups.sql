SELECT clean_ua, line_no IS NOT NULL AS is_listed, category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM ad_events LEFT JOIN lookup_rows USING (placement)
WHERE is_view OR is_imp
GROUP BY clean_ua, is_listed, category
