WITH weeks AS (
    SELECT submitter, week_date, count(*) AS line_count,
           count(*) FILTER (feed = 'scan_unmatched') AS unmatched_lines,
           count(*) FILTER (feed = 'scan_unmatched' AND store_id IS NULL) AS no_store_lines
    FROM ${feed_lines}
    WHERE active AND submitter IS NOT NULL AND week_end IS NOT NULL
    GROUP BY ALL
)
SELECT *, unmatched_lines / line_count AS unmatched_rate,
       (SELECT sum(p.unmatched_lines) / sum(p.line_count) FROM weeks p
        WHERE p.submitter = w.submitter AND w.week_date - p.week_date BETWEEN 7 AND 28) AS prior_rate
FROM weeks w
