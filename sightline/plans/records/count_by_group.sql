SELECT placement, clean_ua, event_code, count(*) AS event_ct
FROM ad_events
GROUP BY placement, clean_ua, event_code
