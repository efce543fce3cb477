SELECT log_offset, line_no, placement, event_code,
       clean_ua AS clean_ua_view, category AS category_view
FROM pairs
WHERE is_view
