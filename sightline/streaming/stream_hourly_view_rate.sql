SELECT date_trunc('hour', epoch_ms(event_ms)) AT TIME ZONE 'UTC' AS hour_start, category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM timely_events JOIN lookup_rows USING (placement)
WHERE is_view OR is_imp
GROUP BY hour_start, category
