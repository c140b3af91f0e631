SELECT * FROM store_attribute
WHERE active AND type_id IN (SELECT type_id FROM type_code WHERE kind = 'attribute' AND code = '00010' AND active)
