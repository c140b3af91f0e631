WITH volumes AS (
    SELECT submitter, week_end, submitted_at, count(*) AS line_count
    FROM ${feed_lines}
    WHERE active AND submitter IS NOT NULL AND week_end IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, median(line_count) OVER recent AS usual_lines,
       CASE WHEN line_count * 3 < usual_lines THEN 'truncated'
            WHEN line_count > usual_lines * 3 THEN 'inflated'
       END AS finding
FROM volumes
WINDOW recent AS (PARTITION BY submitter ORDER BY submitted_at, week_end ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 4 AND finding IS NOT NULL
