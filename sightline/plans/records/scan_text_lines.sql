SELECT collector, received_day,
       count(*) AS line_ct,
       count(*) FILTER (log_line = '') AS blank_ct,
       CAST(sum(strlen(log_line)) AS BIGINT) AS byte_ct,
       max(strlen(log_line)) AS longest_bytes
FROM log_lines
GROUP BY collector, received_day
