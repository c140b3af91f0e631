SELECT DISTINCT store_id, category_id
FROM ${enrolments} JOIN ${cutoff_config} USING (company_id)
WHERE TIMESTAMP '2024-05-15' BETWEEN valid_from AND valid_to
  AND TIMESTAMP '2024-05-15' BETWEEN end_sell_at AND end_at
