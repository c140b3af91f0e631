WITH sent AS (SELECT submitter, week_date FROM ${feed_lines} WHERE active AND submitter IS NOT NULL),
owed AS (
    SELECT submitter, unnest(generate_series(min(week_date), DATE '2024-05-11', INTERVAL 7 DAY))::DATE AS week_date
    FROM sent GROUP BY submitter
),
missing AS (
    SELECT *, week_date - 7 * (row_number() OVER (PARTITION BY submitter ORDER BY week_date))::INTEGER AS run
    FROM owed ANTI JOIN sent USING (submitter, week_date)
)
SELECT submitter, min(week_date) AS from_week, max(week_date) AS to_week, count(*) AS missed_weeks,
       to_week = DATE '2024-05-11' AS ongoing
FROM missing
GROUP BY submitter, run
