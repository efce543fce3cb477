WITH halves AS (
    SELECT *, split_part(clean_ua, '/', 1) AS os, split_part(clean_ua, '/', -1) AS browser FROM pairs
)
SELECT CAST(grouping(os, browser, category) AS INTEGER) AS total_code, os, browser, category,
       count(DISTINCT log_offset) FILTER (is_view) AS view_ct,
       count(DISTINCT log_offset) FILTER (is_imp) AS imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM halves
GROUP BY CUBE (os, browser, category)
HAVING count(*) > 0
