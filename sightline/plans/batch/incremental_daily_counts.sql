SELECT event_day, clean_ua, category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       max(received_at) AS last_received_at
FROM pairs
GROUP BY event_day, clean_ua, category
