WITH everything AS (
    FROM ${feed_lines}
    UNION ALL BY NAME SELECT 'submitters' AS feed, * FROM submitter_reporting
    UNION ALL BY NAME SELECT 'retail' AS feed, * FROM retail_reporting
)
SELECT submitter, week_end, submitted_at,
       count(*) FILTER (feed = 'scan_matched') AS matched_lines,
       count(*) FILTER (feed = 'scan_unmatched') AS unmatched_lines,
       count(*) FILTER (feed = 'submitters') AS submitter_rows,
       count(*) FILTER (feed = 'retail') AS retail_rows,
       CASE WHEN matched_lines = 0 AND unmatched_lines = 0 THEN 'no_source'
            WHEN submitter_rows = 0 AND retail_rows = 0 THEN 'not_loaded'
            WHEN submitter_rows = 0 THEN 'submitter_missing'
            WHEN retail_rows = 0 THEN 'retail_missing'
            WHEN submitter_rows > 1 THEN 'loaded_twice'
            ELSE 'ok'
       END AS finding
FROM everything
WHERE active AND submitter IS NOT NULL AND week_end IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY submitter, week_end, submitted_at
