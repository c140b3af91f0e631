WITH latest AS (
    SELECT store_id, category_id, max(submitted_at) AS last_submitted_at,
           DATE '2024-05-15' - max(submitted_at)::DATE AS silent_days
    FROM ${effective_opt_ins}
    LEFT JOIN (FROM retail_reporting WHERE active AND submitted_at <= TIMESTAMP '2024-05-15')
         USING (store_id, category_id)
    GROUP BY ALL
)
SELECT store_id, category_id, if(silent_days IS NULL, 'never', 'lapsed') AS finding,
       last_submitted_at, silent_days
FROM latest
WHERE silent_days IS NULL OR silent_days > 28
