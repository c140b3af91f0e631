-- Each inner WITH hides a stored target behind its state after an earlier step.
WITH submitters_1 AS MATERIALIZED (FROM submitter_reporting UNION ALL FROM ${load_submitter_reporting}),
submitters_2 AS (
    WITH submitter_reporting AS (FROM submitters_1)
    FROM submitters_1 UNION ALL FROM ${load_submitter_reporting}
),
retail_1 AS MATERIALIZED (FROM retail_reporting UNION ALL FROM ${load_retail_reporting}),
retail_2 AS MATERIALIZED (
    WITH retail_reporting AS (FROM retail_1) FROM retail_1 UNION ALL FROM ${load_retail_reporting}
),
changes_1 AS MATERIALIZED (WITH retail_reporting AS (FROM retail_1) FROM ${status_changes}),
history_1 AS MATERIALIZED (
    SELECT version_id, v.store_id, v.category_id, v.type_id, attribute_value, v.valid_from,
           coalesce(c.valid_from - INTERVAL 1 SECOND, valid_to) AS valid_to, active
    FROM store_attribute v LEFT JOIN changes_1 c ON c.replaced_version_id = v.version_id
    UNION ALL
    SELECT 'new', store_id, category_id, type_id, new_status, valid_from, TIMESTAMP '9999-12-31 23:59:59', true
    FROM changes_1
),
changes_2 AS MATERIALIZED (
    WITH retail_reporting AS (FROM retail_2), store_attribute AS (FROM history_1) FROM ${status_changes}
),
sizes(run_number, target_name, rows_before, rows_updated, rows_after) AS (
    SELECT 1, 'submitter_reporting', (SELECT count(*) FROM submitter_reporting), 0, count(*) FROM submitters_1
    UNION ALL
    SELECT 2, 'submitter_reporting', (SELECT count(*) FROM submitters_1), 0, count(*) FROM submitters_2
    UNION ALL
    SELECT 1, 'retail_reporting', (SELECT count(*) FROM retail_reporting), 0, count(*) FROM retail_1
    UNION ALL
    SELECT 2, 'retail_reporting', (SELECT count(*) FROM retail_1), 0, count(*) FROM retail_2
    UNION ALL
    SELECT 1, 'store_attribute', (SELECT count(*) FROM store_attribute), count(replaced_version_id),
           (SELECT count(*) FROM history_1)
    FROM changes_1
    UNION ALL
    SELECT 2, 'store_attribute', (SELECT count(*) FROM history_1), count(replaced_version_id),
           (SELECT count(*) FROM history_1) + count(*)
    FROM changes_2
)
SELECT run_number::BIGINT AS run_number, target_name, rows_before,
       rows_after - rows_before AS rows_inserted, rows_updated, rows_after
FROM sizes
