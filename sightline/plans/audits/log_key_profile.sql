WITH line_keys AS (
    SELECT log_offset, received_at, token[1] AS key_name,
           arg_max(token[2], token_no) AS key_value, count(*) AS use_ct
    FROM log_lines, unnest(tokens) WITH ORDINALITY AS cut(token, token_no)
    WHERE line_status = 'ok'
    GROUP BY log_offset, received_at, key_name
)
SELECT key_name,
       count(*) AS line_ct,
       count(*) FILTER (use_ct > 1) AS repeated_ct,
       count(DISTINCT key_value) AS distinct_ct,
       count(*) FILTER (key_value IN ('', '-')) AS marker_ct,
       first(key_value ORDER BY value_ct DESC, key_value) AS top_value,
       max(length(key_value)) AS longest_chars,
       min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY key_name, key_value) AS value_ct FROM line_keys)
GROUP BY key_name
