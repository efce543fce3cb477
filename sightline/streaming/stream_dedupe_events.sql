SELECT DISTINCT ON (log_line) event_time, event_code, placement, clean_ua, iid, uid
FROM timely_events
