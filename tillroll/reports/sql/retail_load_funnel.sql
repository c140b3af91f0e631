WITH config AS ${placeholder_config}, catalogue AS ${classify_materials},
judged AS (
    SELECT *,
           EXISTS (FROM config WHERE l.material_id IN (own_material_id, other_material_id)) AS stands_in,
           EXISTS (FROM catalogue m WHERE m.material_id = l.material_id) AS listed,
           EXISTS (FROM catalogue m WHERE m.material_id = l.material_id
                   AND (is_own OR category_id IN (SELECT category_id FROM config))) AS raises_flag
    FROM ${feed_lines} l
)
SELECT feed, submitter,
       CASE WHEN active IS NOT TRUE THEN 'withdrawn'
            WHEN feed = 'scan_unmatched' AND store_id IS NULL THEN 'no_store'
            WHEN material_id IS NULL THEN 'no_material'
            WHEN listed AND (raises_flag OR stands_in) THEN 'catalogued'
            WHEN listed THEN 'category_not_configured'
            WHEN stands_in THEN 'placeholder'
            ELSE 'unknown_material'
       END AS outcome,
       count(*) AS line_count
FROM judged
GROUP BY ALL
