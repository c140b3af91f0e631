WITH reported AS (
    SELECT store_id, week_date, count(*) AS listings FROM ${weekly_listings}
    WHERE week_date <= DATE '2024-05-11' GROUP BY ALL
), weeks AS (
    SELECT store_id, unnest(generate_series(min(week_date), max(week_date), INTERVAL 7 DAY))::DATE AS week_date
    FROM reported GROUP BY store_id
)
SELECT w.store_id, w.week_date,
       a.listings + (b.listings - a.listings) * (w.week_date - a.week_date)
           / greatest(b.week_date - a.week_date, 1) AS listings,
       a.week_date < b.week_date AS imputed,
       greatest((b.week_date - a.week_date) // 7 - 1, 0) AS gap_weeks
FROM weeks w
ASOF JOIN reported a ON a.store_id = w.store_id AND w.week_date >= a.week_date
ASOF JOIN reported b ON b.store_id = w.store_id AND w.week_date <= b.week_date
