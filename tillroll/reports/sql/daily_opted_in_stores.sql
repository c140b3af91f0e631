WITH store_days AS (
    SELECT company_id, run_at::DATE AS run_date,
           bool_or(run_at BETWEEN valid_from AND valid_to AND run_at BETWEEN end_sell_at AND end_at)
               IS TRUE AS today,
           bool_or(run_at - INTERVAL 1 DAY BETWEEN valid_from AND valid_to
                   AND run_at - INTERVAL 1 DAY BETWEEN end_sell_at AND end_at) IS TRUE AS yesterday
    FROM ${enrolments},
         generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-05-15', INTERVAL 1 DAY) days(run_at)
    GROUP BY company_id, store_id, run_at
)
SELECT company_id, run_date, count(*) FILTER (today) AS stores,
       count(*) FILTER (today AND NOT yesterday) AS joined_stores,
       count(*) FILTER (yesterday AND NOT today) AS left_stores
FROM store_days
GROUP BY ALL
