WITH sent AS (
    SELECT DISTINCT submitter, store_id, week_date, week_end, submitted_at FROM ${feed_lines} WHERE active
)
SELECT store_id, week_date, count(DISTINCT a.submitter) AS submitters,
       array_to_string(list_sort(list(DISTINCT a.submitter)), ',') AS submitter_ids,
       bool_or((a.week_end = b.week_end AND a.submitted_at = b.submitted_at) IS TRUE) AS same_instant
FROM sent a JOIN sent b USING (store_id, week_date)
WHERE a.submitter <> b.submitter
GROUP BY store_id, week_date
