WITH days AS (
    SELECT category, event_day,
           count(*) FILTER (is_view) AS view_ct,
           count(*) FILTER (is_imp) AS imp_ct,
           view_ct / nullif(imp_ct, 0) AS day_rate
    FROM pairs
    WHERE event_day IS NOT NULL
    GROUP BY category, event_day
)
SELECT *,
       (SELECT sum(view_ct) / nullif(sum(imp_ct), 0) FROM days other
        WHERE other.category IS NOT DISTINCT FROM days.category
          AND days.event_day - other.event_day BETWEEN 0 AND 6) AS rolling_rate,
       (SELECT day_rate FROM days other
        WHERE other.category IS NOT DISTINCT FROM days.category
          AND days.event_day - other.event_day = 7) AS week_ago_rate
FROM days
