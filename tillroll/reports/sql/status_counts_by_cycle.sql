WITH statuses AS (
    SELECT start_at AS cycle_start, category_id,
           first(attribute_value ORDER BY valid_from DESC, version_id DESC) AS store_status
    FROM ${status_versions} JOIN ${typed_periods} p ON start_at BETWEEN valid_from AND valid_to
    WHERE p.active AND period_type = 'MM' AND start_at <= TIMESTAMP '2024-05-26'
      AND store_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY start_at, store_id, category_id
)
SELECT cycle_start, category_id, store_status, count(*) AS stores,
       count(*) / sum(count(*)) OVER (PARTITION BY cycle_start, category_id) AS store_share
FROM statuses
GROUP BY cycle_start, category_id, store_status
