SELECT log_offset, line_no, placement, event_code, clean_ua, category
FROM ad_events JOIN lookup_rows USING (placement)
