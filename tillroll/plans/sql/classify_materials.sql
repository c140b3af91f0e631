SELECT * FROM sku s
WHERE is_own
   OR (NOT is_own AND NOT EXISTS (FROM sku o WHERE o.is_own AND o.material_id = s.material_id))
