SELECT submitter, store_id, week_end, submitted_at, category_id,
       bool_or(is_own) AS own_reported,
       bool_or(NOT is_own AND EXISTS (FROM ${placeholder_config} c WHERE c.category_id = m.category_id))
           AS other_reported
FROM ${scan_facts} JOIN ${classify_materials} m USING (material_id)
GROUP BY submitter, store_id, week_end, submitted_at, category_id
