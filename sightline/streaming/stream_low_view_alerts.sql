WITH running AS (
    SELECT placement, log_offset, received_at,
           count(*) FILTER (is_view) OVER so_far AS view_ct,
           count(*) FILTER (is_imp) OVER so_far AS imp_ct
    FROM ad_events
    WHERE is_view OR is_imp
    WINDOW so_far AS (PARTITION BY placement ORDER BY received_at, log_offset)
)
SELECT * FROM running
WHERE imp_ct >= 20 AND view_ct * 4 < imp_ct
QUALIFY row_number() OVER (PARTITION BY placement ORDER BY received_at, log_offset) = 1
