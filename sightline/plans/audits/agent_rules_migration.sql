WITH relabelled AS (
    SELECT user_agent, coalesce(arg_min(agent_label, rule_no), 'Other') AS new_label
    FROM agent_classes
    LEFT JOIN agent_rules
      ON contains(user_agent, coalesce(os_text, '')) AND contains(user_agent, coalesce(browser_text, ''))
    GROUP BY user_agent
)
SELECT clean_ua, new_label, count(*) AS event_ct,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct
FROM ad_events JOIN relabelled USING (user_agent)
GROUP BY clean_ua, new_label
