WITH sold AS (
    SELECT DISTINCT quarter_code, submitter, store_id, material_id
    FROM scan_matched JOIN ${fiscal_quarters} ON week_end BETWEEN start_at AND end_at
    WHERE active AND submitter IS NOT NULL AND store_id IS NOT NULL AND material_id IS NOT NULL
),
stores AS (
    SELECT quarter_code, submitter, store_id, count(*) OVER (PARTITION BY quarter_code, submitter) AS chain_stores
    FROM sold GROUP BY quarter_code, submitter, store_id
),
own AS (
    SELECT quarter_code, submitter, material_id, count(*) AS carrying_stores
    FROM sold WHERE material_id IN (SELECT material_id FROM sku WHERE is_own) GROUP BY ALL
)
SELECT quarter_code, submitter, store_id, material_id, carrying_stores, chain_stores
FROM stores
JOIN own USING (quarter_code, submitter)
ANTI JOIN sold USING (quarter_code, submitter, store_id, material_id)
WHERE carrying_stores > chain_stores / 2
