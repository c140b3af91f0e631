-- The flags of all lines stand in for the stored retail_reporting.
WITH flagged AS MATERIALIZED (SELECT *, true AS active FROM ${store_category_flags})
SELECT store_id, category_id, count(*) AS n, count(*) FILTER (own_reported) AS own,
       count(*) FILTER (other_reported) AS other, store_status
FROM flagged
LEFT JOIN (WITH retail_reporting AS (FROM flagged) FROM ${classify_status}) USING (store_id, category_id)
WHERE store_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY ALL
