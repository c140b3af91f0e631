-- The counts behind each store's mix of categories.
SELECT store_id, category_id, count(*) AS line_count
FROM scan_matched JOIN (SELECT DISTINCT material_id, category_id FROM ${classify_materials}) USING (material_id)
WHERE active AND store_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY ALL
