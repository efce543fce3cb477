SELECT log_offset, event_code, clean_ua, category
FROM ad_events JOIN lookup_rows USING (placement)
