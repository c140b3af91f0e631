SELECT v.* REPLACE (
    strftime(c.valid_from - INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S') AS valid_to,
    TIMESTAMP '2024-05-15' AS updated_at,
    'etl' AS updated_by)
FROM store_attribute v JOIN ${status_changes} c ON c.replaced_version_id = v.version_id
