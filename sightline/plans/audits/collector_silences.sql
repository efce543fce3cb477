WITH gaps AS (
    SELECT collector,
           lag(received_at) OVER (PARTITION BY collector ORDER BY received_at) AS silent_from,
           received_at AS silent_until
    FROM ad_log
)
SELECT *,
       (SELECT count(*) FROM ad_log other
        WHERE other.collector <> gaps.collector
          AND other.received_at > silent_from AND other.received_at < silent_until) AS other_line_ct
FROM gaps
WHERE epoch_us(silent_until) - epoch_us(silent_from) > 3600000000
