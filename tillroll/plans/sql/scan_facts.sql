SELECT DISTINCT feed, submitter, store_id, week_end, submitted_at, material_id
FROM ${feed_lines}
WHERE active AND NOT (feed = 'scan_unmatched' AND store_id IS NULL)
