WITH resolved AS (
    SELECT category_code, cutoff,
           (SELECT min(company_id) FROM company c WHERE c.active AND c.code = category_code[:7]) AS maker,
           (SELECT min(company_id) FROM company c WHERE c.active AND c.code = category_code) AS category
    FROM ${setting_entries}
    WHERE steers_jobs AND cutoff IS NOT NULL
)
SELECT category_code,
       CASE WHEN category IS NOT NULL THEN maker END AS company_id,
       CASE WHEN maker IS NOT NULL THEN category END AS category_id,
       cutoff
FROM resolved
