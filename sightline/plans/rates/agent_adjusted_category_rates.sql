WITH classes AS (
    SELECT clean_ua, count(*) FILTER (is_view) / count(*) FILTER (is_imp) AS class_rate
    FROM pairs
    GROUP BY clean_ua
)
SELECT category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       sum(class_rate) FILTER (is_imp) AS expected_views,
       view_ct / nullif(expected_views, 0) AS view_index
FROM pairs JOIN classes USING (clean_ua)
GROUP BY category
HAVING imp_ct > 0
