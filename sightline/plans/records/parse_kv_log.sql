SELECT log_offset, line_status, p, c, user_agent, event_code
FROM log_lines LEFT JOIN ok_lines USING (log_offset)
