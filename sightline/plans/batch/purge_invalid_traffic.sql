WITH verdicts AS (
    SELECT uid, is_invalid FROM viewer_audits
    WHERE is_invalid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY audited_at DESC, audit_id DESC) = 1
),
judged AS (
    SELECT *, coalesce(is_invalid, false) AS is_purged,
           row_number() OVER (PARTITION BY received_day, log_line) = 1 AS is_first_copy
    FROM ad_events LEFT JOIN verdicts USING (uid)
)
SELECT received_day, placement,
       count(*) FILTER (NOT is_purged) AS kept_ct,
       count(*) FILTER (is_purged) AS purged_ct,
       count(*) FILTER (is_view AND NOT is_purged) AS view_ct,
       count(*) FILTER (is_imp AND NOT is_purged) AS imp_ct,
       CAST(coalesce(sum(cost) FILTER (is_imp AND is_purged AND is_first_copy), 0) AS BIGINT)
           AS purged_micros
FROM judged
GROUP BY received_day, placement
