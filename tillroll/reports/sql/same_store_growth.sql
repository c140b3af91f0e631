WITH listed AS (FROM ${weekly_listings}),
comparable AS (
    SELECT store_id, week_date, count(*) OVER (PARTITION BY week_date) AS comparable_stores
    FROM (SELECT store_id, week_date FROM listed INTERSECT SELECT store_id, week_date + 364 FROM listed)
)
SELECT c.week_date, category_id, is_own, comparable_stores,
       count(*) FILTER (l.week_date = c.week_date) AS listings,
       count(*) FILTER (l.week_date < c.week_date) AS prior_listings,
       listings / nullif(prior_listings, 0) AS growth_factor
FROM comparable c
JOIN listed l ON l.store_id = c.store_id AND l.week_date IN (c.week_date, c.week_date - 364)
JOIN (SELECT DISTINCT * FROM ${classify_materials} WHERE category_id IS NOT NULL) USING (material_id)
GROUP BY c.week_date, category_id, is_own, comparable_stores
