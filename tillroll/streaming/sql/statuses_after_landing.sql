-- The accepted lines stand in for the feeds, and the target after their load for the stored one.
WITH accepted AS MATERIALIZED (
    FROM ${feed_lines}
    WHERE submitter IS NOT NULL AND active IS NOT NULL
      AND (feed = 'scan_unmatched' OR (store_id IS NOT NULL AND material_id IS NOT NULL))
      AND submitted_at BETWEEN week_end AND TIMESTAMP '2024-05-15 12:00:00'
), loaded AS MATERIALIZED (
    FROM retail_reporting
    UNION ALL
    FROM (
        WITH scan_matched AS (SELECT * EXCLUDE (feed) FROM accepted WHERE feed = 'scan_matched'),
             scan_unmatched AS (SELECT * EXCLUDE (feed) FROM accepted WHERE feed = 'scan_unmatched')
        FROM ${load_retail_reporting}
    )
)
FROM (WITH retail_reporting AS (FROM loaded) FROM ${classify_status})
JOIN (SELECT store_id, category_id, count(*) AS followed_rows FROM loaded WHERE active GROUP BY ALL)
    USING (store_id, category_id)
