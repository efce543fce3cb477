SELECT placement, category
FROM lookup_rows
