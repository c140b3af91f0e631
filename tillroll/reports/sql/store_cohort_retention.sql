WITH reports AS (
    SELECT DISTINCT store_id, week_date, min(week_date) OVER (PARTITION BY store_id) AS cohort_week
    FROM ${feed_lines}
    WHERE active AND store_id IS NOT NULL AND week_date <= DATE '2024-05-11'
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT store_id) AS cohort_stores,
           unnest(generate_series(0, (DATE '2024-05-11' - cohort_week) // 7)) AS age_weeks
    FROM reports GROUP BY cohort_week
)
SELECT c.cohort_week, age_weeks, cohort_stores, count(store_id) AS reporting_stores,
       count(store_id) / cohort_stores AS retention
FROM cohorts c
LEFT JOIN reports r ON r.cohort_week = c.cohort_week AND r.week_date - r.cohort_week = 7 * age_weeks
GROUP BY c.cohort_week, age_weeks, cohort_stores
