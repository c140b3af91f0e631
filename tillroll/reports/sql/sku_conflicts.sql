WITH materials AS (
    SELECT material_id, count(DISTINCT category_id) AS categories, count(DISTINCT is_own) = 2 AS own_and_other,
           bool_or(category_id IS NULL OR is_own IS NULL) AS incomplete
    FROM sku WHERE material_id IS NOT NULL GROUP BY ALL
)
SELECT material_id, categories, own_and_other, incomplete,
       count(feed) AS line_count, count(DISTINCT store_id) AS stores
FROM materials LEFT JOIN (FROM ${feed_lines} WHERE active) USING (material_id)
WHERE categories > 1 OR own_and_other OR incomplete
GROUP BY ALL
