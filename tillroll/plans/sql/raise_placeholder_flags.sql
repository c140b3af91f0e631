SELECT c.submitter, store_id, week_end, submitted_at, category_id,
       bool_or(c.own_reported OR h.own_reported IS TRUE) AS own_reported,
       bool_or(c.other_reported OR h.other_reported IS TRUE) AS other_reported
FROM ${catalog_flags} c
LEFT JOIN ${placeholder_flags} h USING (store_id, week_end, submitted_at, category_id)
GROUP BY ALL
