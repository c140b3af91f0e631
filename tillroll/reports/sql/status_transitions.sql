WITH stays AS (
    FROM ${status_versions}
    WHERE store_id IS NOT NULL AND category_id IS NOT NULL AND valid_from <= valid_to
      AND attribute_value IN ('S', 'O', 'T', 'C')
    QUALIFY attribute_value IS DISTINCT FROM
            lag(attribute_value) OVER (PARTITION BY store_id, category_id ORDER BY valid_from, version_id)
),
steps AS (
    SELECT category_id, attribute_value AS from_status, lead(attribute_value) OVER in_order AS to_status,
           lead(valid_from::DATE) OVER in_order - valid_from::DATE AS length
    FROM stays
    WINDOW in_order AS (PARTITION BY store_id, category_id ORDER BY valid_from, version_id)
)
SELECT category_id, from_status, to_status, count(*) AS moves, avg(length) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY category_id, from_status) AS move_share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY category_id, from_status, to_status
