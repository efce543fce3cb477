-- The terms that the jobs' definitions share, over the input tables.
WITH log_tokens AS (
    SELECT *,
           DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400e6) AS INTEGER) AS received_day,
           list_transform(
               string_split(rtrim(log_line, ','), ','),
               lambda token: string_split(rtrim(token, '='), '=')
           ) AS tokens
    FROM ad_log
),
log_lines AS (
    SELECT *,
           CASE WHEN log_line <> '' AND rtrim(log_line, ',') = '' THEN 'empty'
                WHEN len(list_filter(tokens, lambda t: len(t) < 2)) > 0 THEN 'malformed'
                ELSE 'ok' END AS line_status
    FROM log_tokens
),
ok_lines AS (
    SELECT log_offset, collector, received_at, received_day, log_line,
           list_filter(tokens, lambda t: t[1] = 'p')[-1][2] AS p,
           list_filter(tokens, lambda t: t[1] = 'userAgent')[-1][2] AS user_agent,
           list_filter(tokens, lambda t: t[1] = 'eventCode')[-1][2] AS event_code,
           list_filter(tokens, lambda t: t[1] = 'c')[-1][2] AS c,
           list_filter(tokens, lambda t: t[1] = 'iid')[-1][2] AS iid,
           list_filter(tokens, lambda t: t[1] = 'uid')[-1][2] AS uid,
           list_filter(tokens, lambda t: t[1] = 'acct')[-1][2] AS acct,
           list_filter(tokens, lambda t: t[1] = 'pos')[-1][2] AS pos,
           list_filter(tokens, lambda t: t[1] = 'ts')[-1][2] AS ts,
           list_filter(tokens, lambda t: t[1] = 'cost')[-1][2] AS cost,
           list_filter(tokens, lambda t: t[1] = 'ms')[-1][2] AS ms
    FROM log_lines
    WHERE line_status = 'ok'
),
-- The built-in OS/browser classes, in order of precedence.
class_rules AS (
    SELECT rule_no, label, split_part(label, '/', 1) AS os, split_part(label, '/', 2) AS browser
    FROM unnest([
        'Android/Chrome', 'Android/Firefox', 'Android/Opera',
        'Blackberry/Chrome', 'Blackberry/Firefox', 'Blackberry/Opera',
        'iOS/Chrome', 'iOS/Firefox', 'iOS/Opera',
        'Linux/Chrome', 'Linux/Firefox', 'Linux/Opera',
        'OS X/Chrome', 'OS X/Firefox', 'OS X/Opera',
        'Windows/Chrome', 'Windows/Firefox', 'Windows/Opera',
        'SmartTV/WebKit', 'Windows/MSIE', 'OS X/Safari', 'iOS/Safari'
    ]) WITH ORDINALITY AS rules(label, rule_no)
),
agent_classes AS (
    SELECT user_agent, coalesce(arg_min(label, rule_no), 'Other') AS clean_ua
    FROM (SELECT DISTINCT user_agent FROM ok_lines WHERE user_agent IS NOT NULL)
    LEFT JOIN class_rules ON contains(user_agent, os) AND contains(user_agent, browser)
    GROUP BY user_agent
),
ad_events AS (
    SELECT log_offset, collector, received_at, received_day, log_line,
           p AS placement, user_agent, event_code, clean_ua,
           event_code = 'view' AS is_view,
           event_code = 'impression' AS is_imp,
           nullif(nullif(c, ''), '-') AS creative,
           nullif(nullif(iid, ''), '-') AS iid,
           nullif(nullif(uid, ''), '-') AS uid,
           nullif(nullif(acct, ''), '-') AS acct,
           nullif(nullif(pos, ''), '-') AS slot,
           CASE WHEN regexp_full_match(ts, '[0-9]{13}') THEN CAST(ts AS BIGINT) END AS event_ms,
           epoch_ms(event_ms) AT TIME ZONE 'UTC' AS event_time,
           CAST(epoch_ms(event_ms) AS DATE) AS event_day,
           CASE WHEN regexp_full_match(cost, '[0-9]{1,9}') THEN CAST(cost AS BIGINT) END AS cost,
           CASE WHEN regexp_full_match(ms, '[0-9]{1,9}') THEN CAST(ms AS BIGINT) END AS view_ms
    FROM ok_lines JOIN agent_classes USING (user_agent)
    WHERE p IS NOT NULL AND event_code IS NOT NULL
),
timely_events AS (
    SELECT * FROM ad_events
    WHERE epoch_us(received_at) - event_ms * 1000 BETWEEN -300000000 AND 86400000000
),
lookup_rows AS (
    SELECT line_no,
           nullif(split_part(csv_line, ',', 1), '') AS placement,
           nullif(split_part(csv_line, ',', 2), '') AS category
    FROM category_lines
    WHERE len(string_split(csv_line, ',')) = 2
),
-- Each view and impression with each lookup row of its placement.
pairs AS (
    SELECT * FROM ad_events JOIN lookup_rows USING (placement) WHERE is_view OR is_imp
),
valid_edits AS (
    SELECT DISTINCT * FROM category_changes
    WHERE placement IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('set', 'delete')
),
first_impressions AS (
    SELECT shown.*,
           (SELECT min(seen.event_ms) FROM ad_events seen
            WHERE seen.is_view AND seen.iid = shown.iid
              AND seen.event_ms BETWEEN shown.event_ms AND shown.event_ms + 1800000) AS first_view_ms
    FROM (
        SELECT * FROM ad_events
        WHERE is_imp AND iid IS NOT NULL AND event_ms IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY iid ORDER BY event_ms, log_offset) = 1
    ) shown
),
showings AS (
    SELECT *, first_view_ms IS NOT NULL AS is_viewed FROM first_impressions
),
report AS (
    SELECT clean_ua AS clean_ua_view, category AS category_view,
           count(*) FILTER (is_view) AS view_ct,
           count(*) FILTER (is_imp) AS imp_ct,
           round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
               || '%' AS view_rate
    FROM pairs
    GROUP BY clean_ua, category
    HAVING view_ct > 0 AND imp_ct > 0
),
-- The events in malformed lines, once text without "=" is joined to the token before it.
recovered_events AS (
    WITH pieces AS (
        SELECT log_offset, piece, piece_no,
               count(*) FILTER (contains(piece, '='))
                   OVER (PARTITION BY log_offset ORDER BY piece_no) AS token_no
        FROM log_lines, unnest(string_split(log_line, ',')) WITH ORDINALITY AS cut(piece, piece_no)
        WHERE line_status = 'malformed' AND piece <> ''
    ),
    mended AS (
        SELECT log_offset, token_no,
               string_split(rtrim(string_agg(piece, ',' ORDER BY piece_no), '='), '=') AS token
        FROM pieces
        WHERE token_no > 0
        GROUP BY log_offset, token_no
    ),
    recovered AS (
        SELECT log_offset,
               arg_max(token[2], token_no) FILTER (token[1] = 'p') AS p,
               arg_max(token[2], token_no) FILTER (token[1] = 'userAgent') AS user_agent,
               arg_max(token[2], token_no) FILTER (token[1] = 'eventCode') AS event_code
        FROM mended
        WHERE len(token) >= 2
        GROUP BY log_offset
    )
    SELECT log_offset, p, user_agent, event_code, coalesce(arg_min(label, rule_no), 'Other') AS clean_ua
    FROM recovered
    LEFT JOIN class_rules ON contains(user_agent, os) AND contains(user_agent, browser)
    WHERE p IS NOT NULL AND user_agent IS NOT NULL AND event_code IS NOT NULL
    GROUP BY log_offset, p, user_agent, event_code
),
-- Each cookie with the smallest one that a chain of shared accounts leads to.
viewers AS (
    WITH RECURSIVE cookies AS (
        SELECT DISTINCT uid, acct FROM ad_events WHERE uid IS NOT NULL
    ),
    links AS (
        SELECT DISTINCT a.uid, b.uid AS other FROM cookies a JOIN cookies b USING (acct)
    ),
    reached(origin, uid) AS (
        SELECT uid, uid FROM cookies
        UNION
        SELECT origin, other FROM reached JOIN links USING (uid) WHERE origin < other
    )
    SELECT uid, min(origin) AS cluster_uid FROM reached GROUP BY uid
)
