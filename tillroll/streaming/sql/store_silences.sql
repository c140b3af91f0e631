WITH submissions AS (
    SELECT DISTINCT store_id, submitted_at FROM scan_matched
    WHERE active AND store_id IS NOT NULL AND submitted_at <= TIMESTAMP '2024-05-15 12:00:00'
),
gaps AS (
    SELECT store_id, submitted_at AS silent_from,
           lead(submitted_at) OVER (PARTITION BY store_id ORDER BY submitted_at) AS resumed_at,
           coalesce(resumed_at, TIMESTAMP '2024-05-15 12:00:00') AS silent_until
    FROM submissions
)
SELECT store_id, silent_from, resumed_at,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 86400000000 AS silent_days
FROM gaps
WHERE silent_until > silent_from + INTERVAL 21 DAY
