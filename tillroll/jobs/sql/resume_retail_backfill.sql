SELECT week_end, category_id, count(*) AS row_count, count(*) FILTER (own_reported) AS own_rows,
       count(*) FILTER (other_reported) AS other_rows, count(DISTINCT store_id) AS stores
FROM ${store_category_flags}
GROUP BY ALL
