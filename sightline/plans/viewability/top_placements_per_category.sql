WITH scored AS (
    SELECT placement,
           count(*) AS showing_ct,
           count(*) FILTER (is_viewed) AS viewed_ct,
           viewed_ct / showing_ct AS q,
           1.96e0 * 1.96e0 / showing_ct AS k,
           if(viewed_ct = 0, 0, (q + k / 2 - sqrt(k * q * (1 - q) + k * k / 4)) / (1 + k)) AS score
    FROM showings
    GROUP BY placement
)
SELECT category, CAST(row_number() OVER ranking AS INTEGER) AS rank_no,
       placement, showing_ct, viewed_ct, score
FROM scored JOIN (SELECT DISTINCT placement, category FROM lookup_rows) USING (placement)
WHERE category IS NOT NULL
WINDOW ranking AS (PARTITION BY category ORDER BY score DESC, showing_ct DESC, placement)
QUALIFY rank_no <= 10
