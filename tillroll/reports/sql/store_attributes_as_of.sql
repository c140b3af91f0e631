SELECT store_id, category_id,
       first(attribute_value ORDER BY valid_from DESC, version_id DESC) FILTER (code = '00010') AS store_status,
       first(attribute_value ORDER BY valid_from DESC, version_id DESC) FILTER (code = '00003') AS store_format,
       first(attribute_value ORDER BY valid_from DESC, version_id DESC) FILTER (code = '00021') AS remark,
       count(*) AS version_count
FROM store_attribute v JOIN type_code t USING (type_id)
WHERE v.active AND t.active AND kind = 'attribute' AND code IN ('00010', '00003', '00021')
  AND store_id IS NOT NULL AND category_id IS NOT NULL AND TIMESTAMP '2024-03-31' BETWEEN valid_from AND valid_to
GROUP BY ALL
