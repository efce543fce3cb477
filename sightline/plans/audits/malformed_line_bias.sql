WITH classed AS (
    SELECT collector, line_status = 'malformed' AS is_malformed, string_split(log_line, ',') AS cut,
           coalesce((SELECT arg_min(label, rule_no) FROM class_rules
                     WHERE contains(log_line, os) AND contains(log_line, browser)), 'Other') AS line_class
    FROM log_lines
)
SELECT collector, line_class,
       count(*) AS line_ct,
       count(*) FILTER (is_malformed) AS malformed_ct,
       count(*) FILTER (is_malformed AND len(list_filter(
           cut,
           lambda token, i: starts_with(token, 'userAgent=')
               AND cut[i + 1] <> '' AND NOT contains(cut[i + 1], '=')
       )) > 0) AS split_agent_ct,
       malformed_ct / line_ct AS malformed_share
FROM classed
GROUP BY collector, line_class
