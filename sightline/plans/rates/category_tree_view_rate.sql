WITH RECURSIVE known(category) AS (
    SELECT category FROM lookup_rows
    UNION SELECT category FROM category_tree
    UNION SELECT parent_category FROM category_tree
),
cover(ancestor, category) AS (
    SELECT category, category FROM known WHERE category IS NOT NULL
    UNION
    SELECT ancestor, tree.category
    FROM cover JOIN category_tree tree ON tree.parent_category = cover.category
),
belonging AS (
    SELECT DISTINCT ancestor, log_offset, is_view, is_imp FROM pairs JOIN cover USING (category)
)
SELECT ancestor AS category, covered_ct,
       count(*) FILTER (is_view) AS view_ct,
       count(*) FILTER (is_imp) AS imp_ct,
       round(CAST(CAST(view_ct / nullif(imp_ct, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)
           || '%' AS view_rate
FROM belonging
JOIN (SELECT ancestor, count(*) AS covered_ct FROM cover GROUP BY ancestor) USING (ancestor)
GROUP BY ancestor, covered_ct
