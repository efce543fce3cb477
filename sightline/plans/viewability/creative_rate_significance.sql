WITH counted AS (
    SELECT creative, campaign,
           count(*) AS showing_ct,
           count(*) FILTER (is_viewed) AS viewed_ct
    FROM showings JOIN creatives USING (creative)
    WHERE campaign IS NOT NULL
    GROUP BY creative, campaign
),
compared AS (
    SELECT *,
           CAST(sum(showing_ct) OVER whole - showing_ct AS BIGINT) AS rest_showing_ct,
           CAST(sum(viewed_ct) OVER whole - viewed_ct AS BIGINT) AS rest_viewed_ct,
           sum(viewed_ct) OVER whole / sum(showing_ct) OVER whole AS q
    FROM counted
    WINDOW whole AS (PARTITION BY campaign)
)
SELECT * EXCLUDE (q),
       CASE WHEN rest_showing_ct > 0 AND q > 0 AND q < 1 THEN
           (viewed_ct / showing_ct - rest_viewed_ct / rest_showing_ct)
           / sqrt(q * (1 - q) * (1 / showing_ct + 1 / rest_showing_ct))
       END AS z_score,
       CASE WHEN z_score > 1.96 THEN 'better'
            WHEN z_score < -1.96 THEN 'worse'
            ELSE 'unclear' END AS verdict
FROM compared
