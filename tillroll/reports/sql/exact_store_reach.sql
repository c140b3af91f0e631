-- What approx_store_reach estimates.
SELECT material_id, quarter_code, count(DISTINCT store_id) AS stores
FROM scan_matched JOIN ${fiscal_quarters} ON week_end BETWEEN start_at AND end_at
WHERE active AND store_id IS NOT NULL AND material_id IS NOT NULL
GROUP BY material_id, ROLLUP (quarter_code)
