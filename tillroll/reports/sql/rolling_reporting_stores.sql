WITH reports AS (
    SELECT store_id, category_id, week_date AS reported,
           min(week_date) OVER (PARTITION BY store_id, category_id) AS first_reported
    FROM ${weekly_flags}
),
weeks AS (SELECT unnest(generate_series(DATE '2023-01-07', DATE '2024-05-11', INTERVAL 7 DAY))::DATE AS week_date)
SELECT category_id, week_date, count(DISTINCT store_id) FILTER (first_reported = week_date) AS new_stores,
       count(DISTINCT store_id) FILTER (reported = week_date) AS stores_1w,
       count(DISTINCT store_id) FILTER (reported BETWEEN week_date - 21 AND week_date) AS stores_4w,
       count(DISTINCT store_id) FILTER (reported BETWEEN week_date - 84 AND week_date) AS stores_13w
FROM reports, weeks
GROUP BY ALL
