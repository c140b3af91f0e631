WITH weeks AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, category_id ORDER BY week_date)::INTEGER AS place
    FROM ${weekly_flags}
    WHERE complete AND week_date <= DATE '2024-05-04'
),
runs AS (
    SELECT store_id, category_id, count(*) AS length, min(week_date) AS since, max(week_date) AS till
    FROM weeks GROUP BY store_id, category_id, week_date - 7 * place
)
SELECT store_id, category_id, sum(length)::BIGINT AS complete_weeks, count(*) AS streaks,
       max(length) AS longest_weeks, first(since ORDER BY length DESC, since) AS longest_from,
       coalesce(max(length) FILTER (till = DATE '2024-05-04'), 0) AS current_weeks
FROM runs
GROUP BY ALL
