WITH numbered AS (
    SELECT ad_format, uid, is_viewed,
           row_number() OVER (PARTITION BY uid, campaign ORDER BY event_ms, log_offset) AS showing_no
    FROM showings JOIN creatives USING (creative)
    WHERE uid IS NOT NULL AND campaign IS NOT NULL
)
SELECT ad_format, CAST(least(showing_no, 10) AS INTEGER) AS exposure_no,
       count(*) AS showing_ct,
       count(*) FILTER (is_viewed) AS viewed_ct,
       count(DISTINCT uid) AS uid_ct,
       viewed_ct / showing_ct AS viewed_share
FROM numbered
GROUP BY ad_format, exposure_no
