WITH hashed AS (
    SELECT *, sha256(to_json([
        store_id, category_id, replaced_version_id, type_id, old_status, new_status, valid_from::VARCHAR,
        '2024-05-15 00:00:00', (SELECT count(*) FROM store_attribute)::VARCHAR])::VARCHAR) AS digest
    FROM ${status_changes}
)
SELECT concat_ws('-', digest[1:8], digest[9:12], digest[13:16], digest[17:20], digest[21:32]) AS version_id,
       store_id, category_id, type_id, new_status AS attribute_value,
       valid_from, '9999-12-31 23:59:59' AS valid_to,
       TIMESTAMP '2024-05-15' AS created_at, 'etl' AS created_by,
       TIMESTAMP '2024-05-15' AS updated_at, 'etl' AS updated_by, true AS active
FROM hashed
