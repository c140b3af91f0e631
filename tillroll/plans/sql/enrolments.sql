SELECT store_id, company_id, initiative_id, valid_from, valid_to, end_sell_at, end_at
FROM store_option o
JOIN initiative i USING (initiative_id, company_id)
JOIN type_code t ON t.type_id = i.type_id AND t.kind = 'initiative' AND t.code = '00017'
JOIN type_code s ON s.type_id = i.subtype_id AND s.kind = 'initiative_subtype' AND s.code = '00015'
WHERE o.active AND i.active AND t.active AND s.active AND option_status = 'Valid' AND store_id IS NOT NULL
