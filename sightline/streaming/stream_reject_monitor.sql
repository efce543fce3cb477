SELECT collector,
       to_timestamp((floor(epoch(received_at) / 3600) - hours_back) * 3600) AS window_start,
       count(*) AS line_ct,
       count(*) FILTER (line_status = 'malformed') AS malformed_ct,
       malformed_ct >= 3 AND malformed_ct * 10 > line_ct AS is_alarm
FROM (SELECT *, unnest(range(6)) AS hours_back FROM log_lines)
GROUP BY collector, window_start
