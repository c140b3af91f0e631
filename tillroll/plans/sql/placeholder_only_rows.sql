SELECT * FROM ${placeholder_flags}
ANTI JOIN ${catalog_flags} USING (store_id, week_end, submitted_at, category_id)
