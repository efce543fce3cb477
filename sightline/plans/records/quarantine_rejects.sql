SELECT 'log' AS stage, log_offset AS line_id, log_line AS record,
       CASE WHEN log_line = '' THEN 'blank line'
            WHEN regexp_matches(log_line, '(^|,)userAgent=[^,]*,[^,=]+(,|$)')
                THEN 'comma in the user agent'
            ELSE 'token without a value' END AS reason
FROM log_lines
WHERE line_status = 'malformed'
UNION ALL
SELECT 'category', line_no, csv_line,
       CASE WHEN csv_line = '' THEN 'blank line'
            WHEN contains(csv_line, ',') THEN 'more than 2 fields'
            ELSE 'fewer than 2 fields' END
FROM category_lines ANTI JOIN lookup_rows USING (line_no)
