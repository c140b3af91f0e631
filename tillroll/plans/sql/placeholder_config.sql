SELECT category_code,
       (SELECT min(company_id) FROM company c WHERE c.active AND c.code = category_code) AS category_id,
       own_material_id, other_material_id
FROM ${setting_entries}
WHERE steers_jobs
