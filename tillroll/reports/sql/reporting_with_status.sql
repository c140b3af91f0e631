SELECT submitter, r.store_id, week_end, submitted_at, r.category_id, version_id, attribute_value AS store_status
FROM retail_reporting r
LEFT JOIN ${status_versions} v
       ON v.store_id = r.store_id AND v.category_id = r.category_id
      AND submitted_at BETWEEN valid_from AND valid_to
WHERE r.active
