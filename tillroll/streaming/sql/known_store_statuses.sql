SELECT * FROM ${classify_status} WHERE store_id IS NOT NULL
