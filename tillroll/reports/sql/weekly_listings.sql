SELECT DISTINCT store_id, week_end::DATE + (6 - dayofweek(week_end))::INTEGER AS week_date, material_id
FROM scan_matched
WHERE active AND store_id IS NOT NULL AND week_end IS NOT NULL AND material_id IS NOT NULL
