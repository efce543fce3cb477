WITH entries AS (
    SELECT placement, count(*) AS row_ct, count(DISTINCT category) AS category_ct,
           count(*) FILTER (category IS NULL) AS null_row_ct
    FROM lookup_rows
    WHERE placement IS NOT NULL
    GROUP BY placement
),
traffic AS (
    SELECT placement, count(*) AS seen_ct FROM ad_events WHERE is_view OR is_imp GROUP BY placement
)
SELECT entries.*,
       coalesce(seen_ct, 0) AS event_ct,
       event_ct * (row_ct - 1) AS excess_ct,
       CASE WHEN category_ct > 1 THEN 'conflicting'
            WHEN row_ct > 1 THEN 'repeated'
            WHEN category_ct = 0 THEN 'blank'
            WHEN event_ct = 0 THEN 'idle'
            ELSE 'fine' END AS finding
FROM entries LEFT JOIN traffic USING (placement)
