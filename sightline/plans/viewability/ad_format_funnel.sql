WITH journeys AS (
    SELECT *,
           (SELECT max(click.event_ms) FROM ad_events click
            WHERE click.event_code = 'click' AND click.iid = shown.iid
              AND click.event_ms BETWEEN shown.event_ms AND shown.event_ms + 1800000) AS last_click_ms
    FROM showings shown
)
SELECT ad_format, slot,
       count(*) AS showing_ct,
       count(*) FILTER (is_viewed) AS viewed_ct,
       count(*) FILTER (last_click_ms >= first_view_ms) AS clicked_ct,
       count(last_click_ms) - clicked_ct AS blind_click_ct
FROM journeys LEFT JOIN creatives USING (creative)
GROUP BY ad_format, slot
