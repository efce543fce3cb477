SELECT campaign,
       count(*) AS showing_ct,
       count(*) FILTER (is_viewed) AS viewed_ct,
       count(*) FILTER (cost IS NULL) AS unpriced_ct,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS cost_micros,
       CAST(coalesce(sum(cost) FILTER (NOT is_viewed), 0) AS BIGINT) AS wasted_micros,
       cost_micros / 1000 / nullif(viewed_ct, 0) AS viewable_cpm
FROM showings LEFT JOIN creatives USING (creative)
GROUP BY campaign
