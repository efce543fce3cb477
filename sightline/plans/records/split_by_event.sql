SELECT log_offset, event_code AS branch, placement AS p, user_agent
FROM ad_events
WHERE is_view OR is_imp
