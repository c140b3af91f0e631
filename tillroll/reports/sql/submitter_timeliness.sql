WITH sent_weeks AS (
    SELECT submitter, cycle_code, min(submitted_at)::DATE - week_end::DATE AS lag_days,
           count(DISTINCT submitted_at) AS deliveries
    FROM submitter_reporting JOIN ${fiscal_cycles} ON week_end BETWEEN start_at AND end_at
    WHERE active AND submitter IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY submitter, cycle_code, week_end
)
SELECT submitter, cycle_code, count(*) AS sent_weeks, count(*) FILTER (lag_days BETWEEN 0 AND 3) AS on_time_weeks,
       count(*) FILTER (deliveries > 1) AS resent_weeks, avg(lag_days) AS mean_lag_days,
       max(lag_days) AS max_lag_days
FROM sent_weeks
GROUP BY ALL
