WITH lines AS ${feed_lines},
changed AS (
    SELECT 'submitter_reporting' AS target_name, *
    FROM submitter_reporting
    SEMI JOIN lines USING (submitter, week_end, submitted_at)
    ANTI JOIN (FROM lines WHERE active) USING (submitter, week_end, submitted_at)
    UNION ALL BY NAME
    SELECT 'retail_reporting' AS target_name, *
    FROM retail_reporting
    SEMI JOIN lines USING (submitter, store_id, week_end, submitted_at)
    ANTI JOIN (FROM lines WHERE active) USING (submitter, store_id, week_end, submitted_at)
)
SELECT target_name, submitter, store_id, week_end, submitted_at, category_id, created_at, created_by,
       TIMESTAMP '2024-05-15 12:00:00' AS updated_at, 'etl' AS updated_by, false AS active
FROM changed
WHERE changed.active
