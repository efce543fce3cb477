WITH deciding AS (
    SELECT * FROM valid_edits
    QUALIFY row_number() OVER (PARTITION BY placement ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT placement, category, change_id, changed_at FROM deciding WHERE change_kind = 'set'
UNION
SELECT placement, category, NULL, NULL
FROM lookup_rows ANTI JOIN deciding USING (placement)
WHERE placement IS NOT NULL
