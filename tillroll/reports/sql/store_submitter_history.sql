WITH weeks AS (
    SELECT store_id, week_date, submitter
    FROM ${feed_lines}
    WHERE feed = 'scan_matched' AND active AND COLUMNS(['submitter', 'store_id', 'week_end']) IS NOT NULL
    GROUP BY store_id, week_date, submitter
    QUALIFY row_number() OVER (PARTITION BY store_id, week_date ORDER BY count(*) DESC, submitter) = 1
),
marked AS (
    SELECT *, submitter IS DISTINCT FROM lag(submitter) OVER (PARTITION BY store_id ORDER BY week_date) AS opens
    FROM weeks
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store_id ORDER BY week_date) AS version_number
    FROM marked
)
SELECT store_id, version_number, submitter, min(week_date) AS from_week,
       lead(min(week_date)) OVER (PARTITION BY store_id ORDER BY version_number) - 1 AS until_date,
       count(*) AS reported_weeks
FROM numbered
GROUP BY store_id, version_number, submitter
