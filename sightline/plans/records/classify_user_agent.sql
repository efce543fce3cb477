SELECT log_offset, clean_ua
FROM ok_lines LEFT JOIN agent_classes USING (user_agent)
