WITH firsts AS ${first_submissions},
stored AS (
    SELECT 'scan_matched' AS table_name, week_end, false AS is_first FROM scan_matched
    UNION ALL
    SELECT 'scan_unmatched', week_end, false FROM scan_unmatched
    UNION ALL
    SELECT 'submitter_reporting', week_end, false FROM submitter_reporting
    UNION ALL
    SELECT 'retail_reporting', week_end, active AND EXISTS (
        FROM firsts
        WHERE firsts.store_id IS NOT DISTINCT FROM retail.store_id
            AND firsts.category_id = retail.category_id
            AND firsts.first_submitted_at = retail.submitted_at
    )
    FROM retail_reporting AS retail
)
SELECT
    table_name,
    CAST(week_end AS DATE) AS week_date,
    CASE
        WHEN week_end IS NULL OR week_end >= TIMESTAMP '2023-05-17' THEN 'kept'
        WHEN is_first THEN 'pinned'
        ELSE 'archived'
    END AS outcome,
    count(*) AS row_count
FROM stored
GROUP BY ALL
