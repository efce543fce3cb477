SELECT log_offset, collector, received_at, event_time, event_day, placement, event_code, clean_ua,
       creative, iid, uid, cost, view_ms
FROM ad_events
