SELECT l.collector, l.received_day,
       count(*) AS line_ct,
       count(*) FILTER (line_status = 'malformed') AS malformed_ct,
       count(*) FILTER (line_status = 'empty') AS empty_ct,
       count(*) FILTER (line_status = 'ok' AND placement IS NULL) AS incomplete_ct,
       count(*) FILTER (placement IS NOT NULL AND row_ct IS NULL) AS unmatched_ct,
       count(row_ct) FILTER (is_view) AS view_ct,
       count(row_ct) FILTER (is_imp) AS imp_ct,
       count(row_ct) FILTER (NOT is_view AND NOT is_imp) AS other_code_ct,
       CAST(coalesce(sum(row_ct - 1) FILTER (is_view OR is_imp), 0) AS BIGINT) AS extra_pair_ct
FROM log_lines l
LEFT JOIN ad_events USING (log_offset)
LEFT JOIN (SELECT placement, count(*) AS row_ct FROM lookup_rows GROUP BY placement) USING (placement)
GROUP BY l.collector, l.received_day
