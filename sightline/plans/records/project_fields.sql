SELECT log_offset, placement, user_agent, event_code, clean_ua
FROM ad_events
