SELECT feed, week_end::DATE AS week_date,
       CASE WHEN submitter IS NULL THEN 'no_submitter'
            WHEN week_end IS NULL THEN 'no_week_end'
            WHEN submitted_at IS NULL THEN 'no_submitted_at'
            WHEN active IS NULL THEN 'no_active'
            WHEN feed = 'scan_matched' AND store_id IS NULL THEN 'no_store'
            WHEN feed = 'scan_matched' AND material_id IS NULL THEN 'no_material'
            WHEN submitted_at < week_end THEN 'early'
            WHEN submitted_at > TIMESTAMP '2024-05-15 12:00:00' THEN 'future'
            ELSE 'accepted'
       END AS outcome,
       count(*) AS line_count
FROM ${feed_lines}
GROUP BY ALL
