SELECT shown.log_offset AS impression_offset, seen.log_offset AS view_offset,
       shown.iid, shown.placement, seen.event_ms - shown.event_ms AS wait_ms
FROM timely_events shown
LEFT JOIN (SELECT * FROM timely_events WHERE is_view) seen
  ON seen.iid = shown.iid AND seen.event_ms BETWEEN shown.event_ms AND shown.event_ms + 1800000
WHERE shown.is_imp AND shown.iid IS NOT NULL
