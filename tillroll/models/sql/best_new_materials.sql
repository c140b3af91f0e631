-- The recommendations, found by scoring every store against every own material.
WITH history AS (
    SELECT DISTINCT submitter, store_id, material_id FROM scan_matched
    WHERE active AND store_id IS NOT NULL AND week_end < TIMESTAMP '2023-12-31'
      AND material_id IN (SELECT material_id FROM sku WHERE is_own)
),
stores AS (
    SELECT store_id, submitter AS chain_id FROM history GROUP BY store_id, submitter
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY submitter IS NULL, count(*) DESC, submitter) = 1
),
overall AS (
    SELECT material_id, count(DISTINCT store_id) / (SELECT count(*) FROM stores) AS popularity
    FROM history GROUP BY material_id
),
sisters AS (
    SELECT chain_id, material_id, count(DISTINCT store_id) AS carrying
    FROM history JOIN stores USING (store_id) GROUP BY ALL
),
chains AS (SELECT chain_id, count(*) AS chain_stores FROM stores GROUP BY ALL),
scored AS (
    SELECT store_id, material_id, (coalesce(carrying, 0) + popularity) / coalesce(chain_stores, 1) AS score
    FROM (FROM stores, overall)
    LEFT JOIN sisters USING (chain_id, material_id)
    LEFT JOIN chains USING (chain_id)
    ANTI JOIN history USING (store_id, material_id)
)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY score DESC, material_id) AS pick_rank,
       material_id, score
FROM scored
QUALIFY pick_rank <= 5
