SELECT event_day, category,
       count(*) FILTER (is_view AND NOT is_late) AS first_view_ct,
       count(*) FILTER (is_imp AND NOT is_late) AS first_imp_ct,
       round(CAST(CAST(first_view_ct / nullif(first_imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS first_rate,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM (SELECT *, epoch_us(received_at) >= epoch_us(event_day + INTERVAL 26 HOUR) AS is_late FROM pairs)
GROUP BY event_day, category
HAVING bool_or(is_late)
