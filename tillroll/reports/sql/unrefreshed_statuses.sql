SELECT version_id, store_id, category_id, attribute_value AS store_status,
       CASE WHEN first_submitted_at IS NOT NULL THEN 'no_rule_applies'
            WHEN category_id IN (SELECT category_id FROM ${cutoff_config}) THEN 'no_submission_since_cutoff'
            ELSE 'category_not_configured'
       END AS reason
FROM ${status_versions} LEFT JOIN ${classify_status} s USING (store_id, category_id)
WHERE s.store_status IS NULL AND store_id IS NOT NULL AND category_id IS NOT NULL
  AND TIMESTAMP '2024-05-15' BETWEEN valid_from AND valid_to
