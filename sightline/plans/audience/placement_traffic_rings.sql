WITH RECURSIVE audiences AS (
    SELECT placement, uid, count(*) OVER (PARTITION BY placement) AS uid_ct
    FROM (SELECT DISTINCT placement, uid FROM ad_events WHERE is_imp AND uid IS NOT NULL)
),
links AS (
    SELECT a.placement, b.placement AS other
    FROM audiences a JOIN audiences b ON a.uid = b.uid AND a.placement <> b.placement
    GROUP BY a.placement, b.placement, a.uid_ct, b.uid_ct
    HAVING count(*) >= 3 AND 4 * count(*) >= a.uid_ct + b.uid_ct - count(*)
),
reached(origin, placement) AS (
    SELECT placement, placement FROM links
    UNION
    SELECT origin, other FROM reached JOIN links USING (placement) WHERE origin < other
)
SELECT placement, ring_placement, count(*) OVER (PARTITION BY ring_placement) AS ring_size, link_ct
FROM (SELECT placement, min(origin) AS ring_placement FROM reached GROUP BY placement)
JOIN (SELECT placement, count(*) AS link_ct FROM links GROUP BY placement) USING (placement)
