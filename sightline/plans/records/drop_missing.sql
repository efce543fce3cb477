SELECT log_offset, p, user_agent, event_code
FROM ok_lines
WHERE p NOT IN ('', '-') AND user_agent NOT IN ('', '-') AND event_code NOT IN ('', '-')
