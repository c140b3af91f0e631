WITH assortments AS (
    SELECT store_id, material_id, count(*) OVER (PARTITION BY store_id) AS materials
    FROM scan_matched
    WHERE active AND store_id IS NOT NULL AND material_id IS NOT NULL
    GROUP BY store_id, material_id
    QUALIFY materials >= 20
)
SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS shared_materials,
       count(*) / (a.materials + b.materials - count(*)) AS jaccard
FROM assortments a JOIN assortments b ON a.material_id = b.material_id AND a.store_id < b.store_id
GROUP BY a.store_id, b.store_id, a.materials, b.materials
HAVING jaccard >= 0.5
