WITH unique_pairs AS (
    SELECT log_line, line_no, clean_ua, category, is_view, is_imp, count(*) - 1 AS retry_ct
    FROM pairs
    GROUP BY ALL
)
SELECT clean_ua, category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       CAST(sum(retry_ct) FILTER (is_view) AS BIGINT) AS retried_view_ct,
       CAST(sum(retry_ct) FILTER (is_imp) AS BIGINT) AS retried_imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM unique_pairs
GROUP BY clean_ua, category
HAVING view_ct > 0 AND imp_ct > 0
