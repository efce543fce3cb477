WITH weeks AS (
    SELECT CAST(date_trunc('week', event_day) AS DATE) AS week_start, clean_ua,
           count(*) FILTER (is_view) AS view_ct,
           count(*) FILTER (is_imp) AS imp_ct
    FROM ad_events
    WHERE event_day IS NOT NULL
    GROUP BY week_start, clean_ua
    HAVING imp_ct > 0
),
later AS (
    SELECT week_start, clean_ua,
           imp_ct / sum(imp_ct) OVER (PARTITION BY week_start) AS part, view_ct / imp_ct AS rate
    FROM weeks
),
earlier AS (
    SELECT week_start + 7 AS week_start, clean_ua, part AS old_part, rate AS old_rate FROM later
)
SELECT week_start, clean_ua,
       coalesce(part, 0) AS imp_share,
       coalesce(rate, old_rate) AS class_rate,
       (imp_share - coalesce(old_part, 0)) * (class_rate + coalesce(old_rate, rate)) / 2 AS mix_effect,
       (class_rate - coalesce(old_rate, rate)) * (imp_share + coalesce(old_part, 0)) / 2 AS rate_effect
FROM later FULL JOIN earlier USING (week_start, clean_ua)
WHERE week_start IN (SELECT week_start FROM later INTERSECT SELECT week_start FROM earlier)
