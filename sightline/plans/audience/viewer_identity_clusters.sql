WITH sizes AS (
    SELECT cluster_uid, count(DISTINCT uid) AS uid_ct, count(DISTINCT acct) AS acct_ct
    FROM viewers JOIN ad_events USING (uid)
    GROUP BY cluster_uid
)
SELECT uid, cluster_uid, uid_ct, acct_ct
FROM viewers JOIN sizes USING (cluster_uid)
