WITH evidence AS (
    SELECT *, false AS placeholder FROM ${catalog_flags}
    UNION ALL
    SELECT *, true FROM ${placeholder_flags}
),
deliveries AS (
    SELECT submitter, category_id, bool_or(placeholder) AS partly, bool_and(placeholder) AS wholly
    FROM evidence WHERE COLUMNS(*) IS NOT NULL
    GROUP BY submitter, store_id, week_end, submitted_at, category_id
)
SELECT submitter, category_id, count(*) AS store_deliveries, count(*) FILTER (partly) AS with_placeholder,
       count(*) FILTER (wholly) AS placeholder_only, placeholder_only / store_deliveries AS reliance
FROM deliveries
GROUP BY submitter, category_id
