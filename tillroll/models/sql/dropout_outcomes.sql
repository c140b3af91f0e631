-- The stores that get a dropout risk, and what became of them.
WITH sent AS (
    SELECT DISTINCT submitter, store_id, week_date FROM ${feed_lines}
    WHERE feed = 'scan_matched' AND active AND submitter IS NOT NULL AND store_id IS NOT NULL
),
judged AS (
    SELECT store_id, first(submitter ORDER BY week_date DESC, submitter) AS submitter
    FROM sent WHERE week_date BETWEEN DATE '2024-02-10' AND DATE '2024-03-02' GROUP BY store_id
),
misses AS (
    SELECT store_id FROM judged
    JOIN (SELECT DISTINCT submitter, week_date FROM sent) USING (submitter)
    ANTI JOIN sent USING (store_id, week_date)
    WHERE week_date BETWEEN DATE '2024-03-09' AND DATE '2024-03-30'
)
SELECT *, store_id IN (FROM misses) AS dropped_out FROM judged
