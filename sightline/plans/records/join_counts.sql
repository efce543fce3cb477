WITH views AS (
    SELECT placement, clean_ua, category, count(*) AS view_ct FROM pairs WHERE is_view GROUP BY ALL
),
impressions AS (
    SELECT placement, clean_ua, category, count(*) AS imp_ct FROM pairs WHERE is_imp GROUP BY ALL
)
SELECT v.*, imp_ct
FROM views v
JOIN impressions i
  ON v.placement = i.placement AND v.clean_ua = i.clean_ua
 AND v.category IS NOT DISTINCT FROM i.category
