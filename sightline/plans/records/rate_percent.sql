WITH texts AS (
    SELECT claim_id,
           '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$' AS number,
           TRY_CAST(regexp_extract(claimed_views, number, 1) AS DOUBLE) AS views,
           TRY_CAST(regexp_extract(claimed_imps, number, 1) AS DOUBLE) AS imps
    FROM publisher_claims
),
quotients AS (
    SELECT claim_id, CASE WHEN imps <> 0 THEN views / imps * 100 END AS rate FROM texts
)
SELECT claim_id,
       CASE WHEN isfinite(rate) THEN
           if(signbit(rate), '-', '')
           || round(CAST(CAST(abs(rate) AS VARCHAR) AS DECIMAL(38, 20)), 2) || '%'
       END AS view_rate
FROM quotients
