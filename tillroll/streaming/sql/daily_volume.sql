SELECT submitter, submitted_at::DATE::TIMESTAMP AS window_start, count(*) AS line_count,
       count(*) FILTER (active) AS active_lines,
       count(*) FILTER (submitted_at > week_end + INTERVAL 168 HOUR) AS backlog_lines,
       max(week_end) AS latest_week_end
FROM scan_matched
WHERE submitted_at IS NOT NULL
GROUP BY ALL
