SELECT clean_ua, label AS shadowed_class, count(*) AS event_ct, count(DISTINCT user_agent) AS agent_ct
FROM ad_events
JOIN class_rules ON contains(user_agent, os) AND contains(user_agent, browser)
WHERE label <> clean_ua
GROUP BY clean_ua, label
