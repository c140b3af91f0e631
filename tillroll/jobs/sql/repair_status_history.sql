WITH versions AS (
    SELECT store_id, category_id, attribute_value, created_at, version_id,
           date_trunc('second', valid_from) AS since, date_trunc('second', valid_to) AS till
    FROM ${status_versions}
    WHERE store_id IS NOT NULL AND category_id IS NOT NULL AND attribute_value IS NOT NULL AND since <= till
),
moments AS (
    SELECT DISTINCT store_id, category_id, unnest([since, till + INTERVAL 1 SECOND]) AS moment FROM versions
),
winners AS (
    SELECT m.store_id, m.category_id, moment,
           first(attribute_value ORDER BY since DESC, created_at DESC NULLS LAST, version_id DESC) AS store_status
    FROM moments m
    LEFT JOIN versions v
           ON v.store_id = m.store_id AND v.category_id = m.category_id AND moment BETWEEN since AND till
    GROUP BY ALL
),
changes AS (
    FROM winners
    QUALIFY store_status IS DISTINCT FROM
            lag(store_status) OVER (PARTITION BY store_id, category_id ORDER BY moment)
)
SELECT store_id, category_id, moment AS valid_from,
       strftime(lead(moment) OVER (PARTITION BY store_id, category_id ORDER BY moment) - INTERVAL 1 SECOND,
                '%Y-%m-%d %H:%M:%S') AS valid_to,
       store_status
FROM changes
QUALIFY store_status IS NOT NULL
