SELECT * FROM scan_unmatched
WHERE active AND store_id IS NOT NULL
  AND material_id IN (SELECT material_id FROM sku WHERE is_own IS NOT NULL AND category_id IS NOT NULL)
