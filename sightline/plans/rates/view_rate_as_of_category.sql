WITH dated AS (
    SELECT e.placement, clean_ua, is_view, is_imp, change_kind, category
    FROM ad_events e
    LEFT JOIN valid_edits c ON c.placement = e.placement AND epoch_us(changed_at) <= event_ms * 1000
    WHERE event_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_offset ORDER BY changed_at DESC, change_id DESC) = 1
),
placed AS (
    SELECT clean_ua, is_view, is_imp, category FROM dated WHERE change_kind = 'set'
    UNION ALL
    SELECT clean_ua, is_view, is_imp, l.category
    FROM dated JOIN lookup_rows l USING (placement)
    WHERE change_kind IS NULL
)
SELECT clean_ua, category,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM placed
GROUP BY clean_ua, category
HAVING view_ct > 0 AND imp_ct > 0
