WITH source AS (FROM ${store_category_flags} WHERE COLUMNS(*) IS NOT NULL),
live AS (FROM retail_reporting WHERE active)
SELECT 'updated' AS change_kind, s.*, created_at, created_by,
       TIMESTAMP '2024-05-15 12:00:00' AS updated_at, 'etl' AS updated_by, active
FROM source s JOIN live t USING (submitter, store_id, week_end, submitted_at, category_id)
WHERE s.own_reported IS DISTINCT FROM t.own_reported OR s.other_reported IS DISTINCT FROM t.other_reported
UNION ALL
SELECT 'inserted', *, true
FROM (FROM source ANTI JOIN live USING (submitter, store_id, week_end, submitted_at, category_id)),
     ${audit_stamp}
