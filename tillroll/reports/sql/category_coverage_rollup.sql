WITH placed AS (
    SELECT quarter_code, code[:7] AS company_code, code AS category_code, r.*
    FROM retail_reporting r
    JOIN company c ON c.company_id = r.category_id AND c.active AND c.code IS NOT NULL
    JOIN ${fiscal_quarters} ON week_end BETWEEN start_at AND end_at
    WHERE r.active AND store_id IS NOT NULL
)
SELECT quarter_code,
       CASE grouping(company_code, category_code) WHEN 0 THEN 'category' WHEN 1 THEN 'company' ELSE 'total'
       END AS grain,
       company_code, category_code, count(DISTINCT store_id) AS stores,
       count(DISTINCT store_id) FILTER (own_reported) AS own_stores,
       count(DISTINCT store_id) FILTER (other_reported) AS other_stores,
       count(DISTINCT (store_id, week_end)) AS store_weeks
FROM placed
GROUP BY quarter_code, ROLLUP (company_code, category_code)
