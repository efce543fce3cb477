WITH grouped AS (
    SELECT clean_ua, slot, count(*) AS viewed_ct, list_sort(list(first_view_ms - event_ms)) AS waits
    FROM showings
    WHERE is_viewed
    GROUP BY clean_ua, slot
)
SELECT clean_ua, slot, viewed_ct,
       waits[(viewed_ct * 50 + 99) // 100] AS p50_ms,
       waits[(viewed_ct * 90 + 99) // 100] AS p90_ms,
       waits[(viewed_ct * 99 + 99) // 100] AS p99_ms,
       list_avg(waits) AS mean_ms
FROM grouped
