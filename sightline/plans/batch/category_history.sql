WITH steps AS (
    SELECT placement, category, changed_at, change_kind = 'set' AS is_set,
           row_number() OVER (PARTITION BY placement ORDER BY changed_at) AS step_no
    FROM (
        SELECT * FROM valid_edits
        QUALIFY change_id = max(change_id) OVER (PARTITION BY placement, changed_at)
    )
    UNION
    SELECT placement, category, NULL, true, 0 FROM lookup_rows WHERE placement IS NOT NULL
),
runs AS (
    SELECT placement, category, arg_min_null(changed_at, step_no) AS valid_from,
           max(step_no) + 1 AS step_no
    FROM (
        SELECT *, step_no - row_number() OVER (PARTITION BY placement, category ORDER BY step_no) AS run
        FROM steps
        WHERE is_set
    )
    GROUP BY placement, category, run
)
SELECT placement, runs.category, valid_from, changed_at AS valid_to
FROM runs LEFT JOIN steps USING (placement, step_no)
