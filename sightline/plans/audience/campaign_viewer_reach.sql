SELECT campaign, count(*) AS imp_ct,
       count(DISTINCT uid) AS cookie_reach, count(DISTINCT cluster_uid) AS viewer_reach
FROM ad_events JOIN creatives USING (creative) JOIN viewers USING (uid)
WHERE is_imp AND campaign IS NOT NULL
GROUP BY campaign
