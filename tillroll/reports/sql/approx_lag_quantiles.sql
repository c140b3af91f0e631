WITH lags AS (
    SELECT submitter, (epoch_us(submitted_at) - epoch_us(week_end)) / 3600e6 AS lag_hours
    FROM ${feed_lines}
    WHERE active AND submitter IS NOT NULL AND lag_hours IS NOT NULL
)
SELECT submitter, count(*) AS line_count, quantile_disc(lag_hours, 0.5) AS p50_hours,
       quantile_disc(lag_hours, 0.9) AS p90_hours, quantile_disc(lag_hours, 0.99) AS p99_hours
FROM lags
GROUP BY ROLLUP (submitter)
HAVING count(*) > 0
