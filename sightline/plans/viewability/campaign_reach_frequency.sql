WITH viewers AS (
    SELECT campaign, uid, count(*) AS frequency, count(*) FILTER (is_viewed) AS viewed_ct
    FROM showings JOIN creatives USING (creative)
    WHERE uid IS NOT NULL AND campaign IS NOT NULL
    GROUP BY campaign, uid
)
SELECT campaign,
       CAST(sum(frequency) AS BIGINT) AS showing_ct,
       count(*) AS served_reach,
       count(*) FILTER (viewed_ct >= 1) AS viewed_reach,
       count(*) FILTER (viewed_ct >= 3) AS viewed_3_reach,
       max(frequency) AS max_frequency
FROM viewers
GROUP BY campaign
