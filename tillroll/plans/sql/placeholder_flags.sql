SELECT submitter, store_id, week_end, submitted_at, category_id,
       bool_or((material_id = own_material_id) IS TRUE) AS own_reported,
       bool_or((material_id = other_material_id) IS TRUE) AS other_reported
FROM ${scan_facts} JOIN ${placeholder_config} ON material_id IN (own_material_id, other_material_id)
GROUP BY ALL
