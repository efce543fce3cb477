SELECT creative, clean_ua, category, campaign,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM pairs LEFT JOIN creatives USING (creative)
WHERE creative IS NOT NULL
GROUP BY creative, clean_ua, category, campaign
HAVING view_ct > 0 AND imp_ct > 0
