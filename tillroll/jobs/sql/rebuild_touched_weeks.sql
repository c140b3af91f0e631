WITH touched AS (
    SELECT DISTINCT week_end::DATE AS week_date FROM ${feed_lines}
    WHERE submitted_at > TIMESTAMP '2024-05-12' AND submitted_at <= TIMESTAMP '2024-05-15 12:00:00'
),
target AS (
    SELECT week_end, false AS rebuilt, active, own_reported, other_reported
    FROM retail_reporting ANTI JOIN touched ON week_date = week_end::DATE
    UNION ALL
    SELECT week_end, true, true, own_reported, other_reported
    FROM ${store_category_flags} SEMI JOIN touched ON week_date = week_end::DATE
)
SELECT week_end::DATE AS week_date, rebuilt, count(*) AS row_count, count(*) FILTER (active) AS active_rows,
       count(*) FILTER (own_reported) AS own_rows, count(*) FILTER (other_reported) AS other_rows
FROM target
GROUP BY ALL
