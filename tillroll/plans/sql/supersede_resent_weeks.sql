WITH live AS (FROM retail_reporting WHERE active AND submitted_at IS NOT NULL),
store_weeks AS (
    SELECT submitter, store_id, week_end, max(submitted_at) AS submitted_at,
           count(DISTINCT submitted_at) AS deliveries, min(submitted_at) AS first_submitted_at
    FROM live GROUP BY submitter, store_id, week_end
)
SELECT submitter, store_id, week_end, category_id, submitted_at,
       bool_or(own_reported IS TRUE) AS own_reported, bool_or(other_reported IS TRUE) AS other_reported,
       deliveries, first_submitted_at
FROM live JOIN store_weeks USING (submitter, store_id, week_end, submitted_at)
GROUP BY ALL
