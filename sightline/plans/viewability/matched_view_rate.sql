SELECT clean_ua, category,
       count(*) AS showing_ct,
       count(*) FILTER (is_viewed) AS viewed_ct,
       round(CAST(CAST(viewed_ct / nullif(showing_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM showings JOIN (SELECT DISTINCT placement, category FROM lookup_rows) USING (placement)
GROUP BY clean_ua, category
