SELECT feed, submitter, count(*) AS line_count, count(*) FILTER (active) AS active_lines,
       count(*) - count(store_id) AS null_stores, count(*) - count(week_end) AS null_week_ends,
       count(*) - count(submitted_at) AS null_submitted, count(*) - count(material_id) AS null_materials,
       count(*) - count(DISTINCT (store_id, week_end, submitted_at, material_id, active)) AS repeated_lines,
       count(DISTINCT store_id) AS stores, count(DISTINCT material_id) AS materials,
       min(week_end) AS first_week_end, max(week_end) AS last_week_end
FROM ${feed_lines}
GROUP BY ALL
