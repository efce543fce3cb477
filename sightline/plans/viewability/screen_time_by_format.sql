SELECT ad_format, slot,
       count(*) AS view_ct,
       count(view_ms) AS measured_ct,
       count(*) FILTER (view_ms >= if(ad_format = 'video', 2000, 1000)) AS billable_ct,
       avg(view_ms) AS mean_ms
FROM ad_events LEFT JOIN creatives USING (creative)
WHERE is_view
GROUP BY ad_format, slot
