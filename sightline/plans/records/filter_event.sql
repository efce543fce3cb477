SELECT log_offset, placement, user_agent, event_code
FROM ad_events
WHERE is_view
