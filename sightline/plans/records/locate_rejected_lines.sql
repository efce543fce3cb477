WITH placed AS (
    SELECT 'log' AS stage, collector, received_day, log_offset AS place, log_line AS record,
           CASE WHEN line_status <> 'malformed' THEN NULL
                WHEN log_line = '' THEN 'blank line'
                WHEN regexp_matches(log_line, '(^|,)userAgent=[^,]*,[^,=]+(,|$)')
                    THEN 'comma in the user agent'
                ELSE 'token without a value' END AS reason
    FROM log_lines
    UNION ALL
    SELECT 'category', NULL, NULL, line_no, csv_line,
           CASE WHEN csv_line = '' THEN 'blank line'
                WHEN len(string_split(csv_line, ',')) > 2 THEN 'more than 2 fields'
                WHEN len(string_split(csv_line, ',')) < 2 THEN 'fewer than 2 fields' END
    FROM category_lines
)
SELECT stage, collector, received_day,
       CAST(sum(strlen(record) + 1) OVER in_file - strlen(record) - 1 AS BIGINT) AS byte_offset,
       record, reason
FROM placed
WINDOW in_file AS (PARTITION BY stage, collector, received_day ORDER BY place)
QUALIFY reason IS NOT NULL
