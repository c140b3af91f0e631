WITH weeks AS (
    SELECT submitter, category_id, bool_or(own_reported IS TRUE) AS own, bool_or(other_reported IS TRUE) AS other
    FROM retail_reporting
    WHERE active AND COLUMNS(['submitter', 'store_id', 'week_end', 'category_id']) IS NOT NULL
    GROUP BY submitter, store_id, week_end, category_id
)
SELECT submitter, category_id, count(*) AS store_weeks, count(*) FILTER (own AND other) AS both_weeks,
       count(*) FILTER (own AND NOT other) AS own_only_weeks,
       count(*) FILTER (other AND NOT own) AS other_only_weeks,
       count(*) FILTER (NOT own AND NOT other) AS neither_weeks, avg(other::INTEGER) AS other_rate,
       (SELECT avg(p.other::INTEGER) FROM weeks p
        WHERE p.category_id = w.category_id AND p.submitter <> w.submitter) AS peer_other_rate
FROM weeks w
GROUP BY submitter, category_id
