WITH unlisted AS (
    SELECT placement, count(*) AS event_ct,
           count(*) FILTER (is_view) AS view_ct,
           count(*) FILTER (is_imp) AS imp_ct,
           min(received_at) AS first_received_at
    FROM ad_events ANTI JOIN lookup_rows USING (placement)
    GROUP BY placement
)
SELECT *,
       (SELECT min(l.placement) FROM lookup_rows l
        WHERE nullif(ltrim(translate(l.placement, ' "', ''), '0'), '')
              = ltrim(translate(unlisted.placement, ' "', ''), '0')) AS likely_placement
FROM unlisted
