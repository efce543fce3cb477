WITH standing AS (
    SELECT placement, claim_day, claim_id,
           TRY_CAST(regexp_extract(claimed_views, '^[0-9]{1,9}$') AS BIGINT) AS claimed_view_ct,
           TRY_CAST(regexp_extract(claimed_imps, '^[0-9]{1,9}$') AS BIGINT) AS claimed_imp_ct
    FROM publisher_claims
    WHERE placement IS NOT NULL AND claim_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY placement, claim_day ORDER BY sent_at DESC, claim_id DESC) = 1
),
compared AS (
    SELECT s.*,
           count(*) FILTER (is_view) AS view_ct,
           count(*) FILTER (is_imp) AS imp_ct
    FROM standing s
    LEFT JOIN ad_events e ON e.placement = s.placement AND e.event_day = s.claim_day
    GROUP BY ALL
)
SELECT *,
       CASE WHEN claimed_view_ct IS NULL OR claimed_imp_ct IS NULL THEN 'unreadable'
            WHEN 10 * claimed_view_ct BETWEEN 9 * view_ct AND 11 * view_ct
             AND 10 * claimed_imp_ct BETWEEN 9 * imp_ct AND 11 * imp_ct THEN 'agreed'
            ELSE 'disputed' END AS verdict
FROM compared
