SELECT placement, clean_ua, category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct
FROM pairs
GROUP BY placement, clean_ua, category
HAVING view_ct > 0 AND imp_ct > 0
