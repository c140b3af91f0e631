SELECT material_id,
       CASE WHEN material_id IN (SELECT material_id FROM sku) THEN 'unflagged' ELSE 'unlisted' END AS reason,
       count(*) AS line_count, count(DISTINCT store_id) AS stores, count(DISTINCT submitter) AS submitters,
       min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
FROM ${feed_lines}
ANTI JOIN (FROM sku WHERE is_own IS NOT NULL) USING (material_id)
ANTI JOIN ${placeholder_config} ON material_id IN (own_material_id, other_material_id)
WHERE active AND material_id IS NOT NULL
GROUP BY material_id
