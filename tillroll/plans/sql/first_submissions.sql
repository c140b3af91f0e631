SELECT store_id, category_id, company_id, min(submitted_at) AS first_submitted_at
FROM retail_reporting JOIN ${cutoff_config} USING (category_id)
WHERE active AND submitted_at >= cutoff
GROUP BY ALL
