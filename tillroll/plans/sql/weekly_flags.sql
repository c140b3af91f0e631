SELECT store_id, category_id, week_end::DATE + (6 - dayofweek(week_end))::INTEGER AS week_date,
       (bool_or(own_reported) AND bool_or(other_reported)) IS TRUE AS complete
FROM retail_reporting
WHERE active AND store_id IS NOT NULL AND category_id IS NOT NULL AND week_end IS NOT NULL
GROUP BY ALL
