WITH carried AS (
    SELECT DISTINCT category_id, is_own, material_id, store_id
    FROM scan_matched JOIN ${classify_materials} USING (material_id)
    WHERE active AND store_id IS NOT NULL AND category_id IS NOT NULL
),
materials AS (SELECT category_id, is_own, material_id, count(*) AS stores FROM carried GROUP BY ALL),
categories AS (SELECT category_id, count(DISTINCT store_id) AS category_stores FROM carried GROUP BY ALL)
SELECT category_id, is_own,
       row_number() OVER (PARTITION BY category_id, is_own ORDER BY stores DESC, material_id) AS reach_rank,
       material_id, stores, category_stores, stores / category_stores AS reach
FROM materials JOIN categories USING (category_id)
QUALIFY reach_rank <= 10
