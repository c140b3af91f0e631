WITH latest AS (
    FROM scan_matched
    WHERE active AND COLUMNS(*) IS NOT NULL
    QUALIFY submitted_at = max(submitted_at) OVER (PARTITION BY submitter, store_id, week_end)
),
listed AS (
    SELECT DISTINCT submitter, store_id, week_end, material_id, category_id, is_own, cycle_code
    FROM latest
    JOIN ${classify_materials} USING (material_id)
    JOIN ${fiscal_cycles} ON week_end BETWEEN start_at AND end_at
    WHERE category_id IS NOT NULL
)
SELECT submitter, category_id, cycle_code, count(*) AS listings, count(*) FILTER (is_own) AS own_listings,
       avg(is_own::INTEGER) AS own_share
FROM listed
GROUP BY ALL
