-- The rows to forecast, with the plain median of the last eight weeks as a yardstick.
WITH volumes AS (
    SELECT submitter, week_date, count(DISTINCT (store_id, material_id)) AS actual_volume
    FROM ${feed_lines}
    WHERE feed = 'scan_matched' AND active AND COLUMNS(* EXCLUDE (submitted_at)) IS NOT NULL
    GROUP BY ALL
),
expected AS (
    SELECT submitter, list_median(list(actual_volume ORDER BY week_date DESC)[:8]) AS recent_median,
           DATE '2024-03-02' + unnest([7, 14, 21, 28]) AS week_date
    FROM volumes WHERE volumes.week_date <= DATE '2024-03-02'
    GROUP BY submitter HAVING max(volumes.week_date) >= DATE '2024-02-10'
)
SELECT submitter, week_date, actual_volume, recent_median
FROM expected LEFT JOIN volumes USING (submitter, week_date)
