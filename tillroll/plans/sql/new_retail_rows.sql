SELECT * FROM ${store_category_flags}
ANTI JOIN (FROM retail_reporting WHERE active) USING (submitter, store_id, week_end, submitted_at)
